"""Customer ids that belong to one person, found by the emails they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import normalize_email
from ordersmith.plans.cleaning import JUDGED_FEEDS_SQL, judge_customers
from ordersmith.plans.loading import stage
from ordersmith.plans.sql_expressions import NORMALIZED_EMAIL_SQL_EXPR
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import read_table


def linked_ids(spark: SparkSession, held: DataFrame, work_dir: str) -> DataFrame:
    """(customer_id, person) for ids that share an email, or are connected by a chain of such ids.

    ``held`` has (customer_id, email).  ``person`` is the smallest id of the chain.  In each
    round an id takes the smallest person among all who share an email with it, and then
    that person's own, so that long chains shrink fast.
    """
    pairs = held.where("customer_id is not null and email is not null").distinct()
    shared = pairs.groupBy("email").agg(F.count("*").alias("ids")).where("ids > 1")
    pairs = stage(pairs.join(shared, "email", "left_semi"), f"{work_dir}/shared_emails")
    persons = stage(pairs.select("customer_id", F.col("customer_id").alias("person")).distinct(), f"{work_dir}/round=0")
    last = 0
    while True:
        by_email = pairs.join(persons, "customer_id").groupBy("email").agg(F.min("person").alias("person"))
        nearest = pairs.join(by_email, "email").groupBy("customer_id").agg(F.min("person").alias("nearest"))
        theirs = persons.select(F.col("customer_id").alias("nearest"), F.col("person").alias("next"))
        moved = nearest.join(theirs, "nearest").join(persons, "customer_id")
        last += 1
        after = stage(moved.select("customer_id", F.least("nearest", "next").alias("person"), F.col("person").alias("before")), f"{work_dir}/round={last}")
        persons = after.select("customer_id", "person")
        if after.where("person != before").isEmpty():
            return persons


def merged_customers(spark: SparkSession, stored: DataFrame, sent: DataFrame, orders: DataFrame, work_dir: str) -> DataFrame:
    """Each id of a person with several, the id that is kept, and how many orders name it.

    ``stored`` and ``sent`` have (customer_id, email, signup_date), and ``orders`` has
    (customer_id, order_id).  A stored id is kept before any other, then the one with the
    latest signup, then the highest.
    """
    rows = stored.select("*", F.lit(True).alias("stored")).unionByName(sent.select("*", F.lit(False).alias("stored")))
    rows = rows.select("customer_id", normalize_email("email").alias("email"), "signup_date", "stored")
    persons = linked_ids(spark, rows.select("customer_id", "email"), work_dir)
    claims = rows.join(persons, "customer_id").groupBy("person", "customer_id").agg(F.max("stored").alias("stored"), F.max("signup_date").alias("signup"))
    kept = claims.groupBy("person").agg(F.max(F.struct("stored", "signup", "customer_id"))["customer_id"].alias("kept_customer_id"))
    placed = orders.join(persons, "customer_id", "left_semi").groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    merged = persons.join(kept, "person").join(placed, "customer_id", "left")
    return merged.select("customer_id", "kept_customer_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))


def merge_duplicate_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merged ids over the stored customers and the feed's, but for rows that break a rule."""
    judged = judge_customers(read_table(spark, folder, "customer_rows")).where("reject_reason = 'duplicate_email'")
    sent = judged.select("customer_id", F.col("email_norm").alias("email"), F.col("signup_parsed").alias("signup_date"))
    stored = read_table(spark, folder, "customer_store").select("customer_id", "email", "signup_date")
    orders = read_table(spark, folder, "order_store").select("customer_id", "order_id")
    orders = orders.unionByName(read_table(spark, folder, "order_rows").select("customer_id", "order_id"))
    return merged_customers(spark, stored, sent, orders, new_work_dir(spark, "persons"))


MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH RECURSIVE {JUDGED_FEEDS_SQL},
held AS (
  SELECT customer_id, {NORMALIZED_EMAIL_SQL_EXPR} AS email, signup_date, true AS stored FROM customer_store
  UNION ALL SELECT customer_id, e, sd, false FROM jc WHERE reject_reason IS NULL OR reject_reason = 'duplicate_email'
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b USING (email) WHERE a.customer_id != b.customer_id),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
claims AS (SELECT customer_id, bool_or(stored) AS stored, max(signup_date) AS signup FROM held GROUP BY customer_id),
placed AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders
  FROM (SELECT customer_id, order_id FROM order_store UNION ALL SELECT customer_id, order_id FROM order_rows) GROUP BY customer_id
)
SELECT r.a AS customer_id, first(c.customer_id ORDER BY c.stored DESC, c.signup DESC NULLS LAST, c.customer_id DESC) AS kept_customer_id,
       coalesce(any_value(p.orders), 0) AS orders
FROM (SELECT a, b FROM reached UNION SELECT a, a FROM links) r JOIN claims c ON c.customer_id = r.b LEFT JOIN placed p ON p.customer_id = r.a
GROUP BY r.a
"""
