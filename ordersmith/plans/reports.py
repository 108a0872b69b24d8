"""Revenue and data-quality reports over the target tables.

Money is summed exactly as decimals: currencies are simply added and every status
counts, as the published views define it.  Aggregations run before joins wherever the
report allows it (spend per customer is summed before the customer's name is attached),
so a hot customer or SKU collapses to one row per task before any shuffle.

Each report has a reference statement in DuckDB SQL over tables of the same names,
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import line_revenue, normalize_email, parse_signup_date, rounded_mean, utc_day
from ordersmith.operators.joins import missing_parent, parent_keys
from ordersmith.operators.ranking import rank_desc, top_k_ranked
from ordersmith.plans.sql_expressions import NORMALIZED_EMAIL_SQL_EXPR, signup_date_sql
from ordersmith.sources.tables import read_table

TOP_K = 10


# ---------------------------------------------------------------------------
# Analytics


def daily_metrics(orders: DataFrame) -> DataFrame:
    """Order count, exact revenue and exact-mean order value per UTC day, by date."""
    per_day = orders.groupBy(utc_day("order_ts").alias("date")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("total_amount").alias("total_revenue"),
    )
    return per_day.select(
        "date",
        F.col("orders_count").cast("long"),
        F.col("total_revenue").cast("decimal(22,2)"),
        rounded_mean("total_revenue", "orders_count").alias("average_order_value"),
    ).orderBy("date")


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime spend and order count per customer who has orders."""
    per_customer = orders.groupBy("customer_id").agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("lifetime_spend"),
        F.count("order_id").cast("long").alias("total_orders"),
    )
    return customers.select("customer_id", "full_name", "email").join(per_customer, "customer_id", "inner")


SPEND_COLUMNS = ["customer_id", "full_name", "email", "lifetime_spend", "total_orders", "spend_rank"]


def top_customers(customers: DataFrame, orders: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest spenders, their spend rank among all customers with orders."""
    ranked = top_k_ranked(customer_spend(customers, orders), "lifetime_spend", k, ["customer_id"], "spend_rank")
    return ranked.select(*SPEND_COLUMNS)


def customer_spend_ranking(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Spend, order count and spend rank of every customer with orders."""
    return rank_desc(customer_spend(customers, orders), "lifetime_spend", "spend_rank").select(*SPEND_COLUMNS)


def sku_revenue(items: DataFrame) -> DataFrame:
    """Units and exact revenue per (sku, category) pair, compared exactly."""
    return items.groupBy("sku", "category").agg(
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.sum(line_revenue()).cast("decimal(38,2)").alias("total_revenue"),
    )


SKU_COLUMNS = ["sku", "category", "total_units_sold", "total_revenue", "revenue_rank"]


def top_skus(items: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest-revenue (sku, category) pairs and their revenue rank."""
    return top_k_ranked(sku_revenue(items), "total_revenue", k, ["sku", "category"], "revenue_rank").select(*SKU_COLUMNS)


def sku_revenue_ranking(items: DataFrame) -> DataFrame:
    """Units, revenue and revenue rank of every (sku, category) pair."""
    return rank_desc(sku_revenue(items), "total_revenue", "revenue_rank").select(*SKU_COLUMNS)


def average_order_value(orders: DataFrame) -> DataFrame:
    """Per customer: order count and the exact mean amount rounded to cents."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("_total")
    )
    return per_customer.select(
        F.col("customer_id").cast("long"),
        F.col("orders").cast("long"),
        rounded_mean("_total", "orders").alias("average_order_value"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each stored customer paired with each of their orders (an inner join)."""
    return orders.select("customer_id", "order_id", "total_amount").join(
        customers.select("customer_id", "full_name"), "customer_id", "inner"
    ).select("customer_id", "full_name", "order_id", "total_amount")


def order_days(orders: DataFrame) -> DataFrame:
    """Each order's UTC calendar day."""
    return orders.select("order_id", utc_day("order_ts").alias("order_date"))


def line_revenues(items: DataFrame) -> DataFrame:
    """Exact revenue of each order line."""
    return items.select("order_id", "line_no", line_revenue().alias("line_revenue"))


def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with lines whose amount differs from the sum of their line revenue."""
    per_order = items.groupBy("order_id").agg(F.sum(line_revenue()).cast("decimal(38,2)").alias("items_revenue"))
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id", "inner")
    return joined.where(F.col("total_amount") != F.col("items_revenue")).select(
        "order_id",
        "total_amount",
        "items_revenue",
        (F.col("total_amount") - F.col("items_revenue")).cast("decimal(38,2)").alias("difference"),
    )


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Stored orders that have no stored line at all."""
    return missing_parent(
        orders.select("order_id", "customer_id", "order_ts", "status", "total_amount"), items, "order_id"
    )


# ---------------------------------------------------------------------------
# Data quality


def _id_list(ids) -> F.Column:
    """Ids in ascending numeric order, joined by a comma and a space."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(ids)), lambda x: x.cast("string")), ", ")


def duplicate_emails(customers: DataFrame, signup=None) -> DataFrame:
    """Emails (normalised) held by more than one row, with ids and earliest signup.

    Groups are counted first; only emails held more than once have their ids
    collected, so the common single-row emails never build a list.
    """
    signup_col = signup if signup is not None else F.col("signup_date")
    rows = customers.select(
        normalize_email("email").alias("email"), F.col("customer_id").cast("long").alias("customer_id"),
        signup_col.alias("signup"),
    ).where(F.col("email").isNotNull())
    shared = rows.groupBy("email").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("email")
    dupes = rows.join(shared, "email", "left_semi")
    return dupes.groupBy("email").agg(
        F.count(F.lit(1)).cast("long").alias("duplicate_count"),
        _id_list(F.col("customer_id")).alias("customer_ids"),
        F.min("signup").alias("earliest_signup"),
    )


def duplicate_emails_raw(customer_rows: DataFrame) -> DataFrame:
    """Source conflicts in the raw feed: shared emails once case and spaces are ignored."""
    return duplicate_emails(customer_rows, signup=parse_signup_date("signup_date"))


def orphan_orders(orders: DataFrame, *customer_sources: DataFrame) -> DataFrame:
    """Orders whose customer_id is null or found in none of ``customer_sources``."""
    known = None
    for src in customer_sources:
        keys = src.select(F.col("customer_id").cast("long"))
        known = keys if known is None else known.unionByName(keys)
    return missing_parent(
        orders.select("order_id", "customer_id", "order_ts", "status", "total_amount"),
        parent_keys(known, "customer_id"),
        "customer_id",
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def daily_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    return daily_metrics(read_table(spark, folder, "order_store"))


def top_customers_report(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(read_table(spark, folder, "customer_store"), read_table(spark, folder, "order_store"))


def top_skus_report(spark: SparkSession, folder: str) -> DataFrame:
    return top_skus(read_table(spark, folder, "order_item_store"))


def customer_spend_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend_ranking(read_table(spark, folder, "customer_store"), read_table(spark, folder, "order_store"))


def sku_revenue_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    return sku_revenue_ranking(read_table(spark, folder, "order_item_store"))


def average_order_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return average_order_value(read_table(spark, folder, "order_store"))


def customer_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    return customer_orders(read_table(spark, folder, "customer_store"), read_table(spark, folder, "order_store"))


def order_days_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_days(read_table(spark, folder, "order_store"))


def line_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return line_revenues(read_table(spark, folder, "order_item_store"))


def order_total_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_total_mismatch(read_table(spark, folder, "order_store"), read_table(spark, folder, "order_item_store"))


def orders_without_items_report(spark: SparkSession, folder: str) -> DataFrame:
    return orders_without_items(read_table(spark, folder, "order_store"), read_table(spark, folder, "order_item_store"))


def duplicate_emails_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_emails(read_table(spark, folder, "customer_store"))


def duplicate_emails_raw_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_emails_raw(read_table(spark, folder, "customer_rows"))


def orphan_orders_report(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "order_rows")
    return orphan_orders(orders, read_table(spark, folder, "customer_store"), read_table(spark, folder, "customer_rows"))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over tables of the same names)

# Exact mean in integer cents, rounded half away from zero.
_MEAN_CENTS = (
    "CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(20,0)) * 0.01"
)

DAILY_METRICS_SQL = f"""
SELECT date, CAST(n AS BIGINT) AS orders_count, CAST(total AS DECIMAL(22,2)) AS total_revenue,
       CAST({_MEAN_CENTS} AS DECIMAL(16,2)) AS average_order_value
FROM (
  SELECT CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS n, sum(total_amount) AS total,
         sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s
  FROM order_store GROUP BY 1
) ORDER BY date
"""

# A rank is one more than the number of groups with a strictly higher total.
CUSTOMER_SPEND_RANKING_SQL = """
WITH spent AS (SELECT customer_id, sum(total_amount) AS spend, count(*) AS n FROM order_store GROUP BY ALL),
     levels AS (SELECT spend, count(*) AS holders FROM spent WHERE customer_id IN (SELECT customer_id FROM customer_store) GROUP BY ALL),
     places AS (SELECT a.spend, 1 + coalesce(sum(b.holders), 0) AS place FROM levels a LEFT JOIN levels b ON b.spend > a.spend GROUP BY ALL)
SELECT customer_id, full_name, email, CAST(spend AS DECIMAL(22,2)) AS lifetime_spend,
       CAST(n AS BIGINT) AS total_orders, CAST(place AS INTEGER) AS spend_rank
FROM spent JOIN places USING (spend) JOIN customer_store USING (customer_id)
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_SPEND_RANKING_SQL}) ORDER BY lifetime_spend DESC, customer_id LIMIT 10
"""

SKU_REVENUE_RANKING_SQL = """
WITH sold AS (SELECT sku, category, sum(quantity) AS units, sum(quantity * unit_price) AS revenue FROM order_item_store GROUP BY ALL),
     levels AS (SELECT revenue, count(*) AS holders FROM sold GROUP BY ALL),
     places AS (SELECT a.revenue, 1 + coalesce(sum(b.holders), 0) AS place FROM levels a LEFT JOIN levels b ON b.revenue > a.revenue GROUP BY ALL)
SELECT sku, category, CAST(units AS BIGINT) AS total_units_sold, CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       CAST(place AS INTEGER) AS revenue_rank
FROM sold JOIN places USING (revenue)
"""

TOP_SKUS_SQL = f"""
SELECT * FROM ({SKU_REVENUE_RANKING_SQL}) ORDER BY total_revenue DESC, sku, category LIMIT 10
"""

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT customer_id, CAST(n AS BIGINT) AS orders, CAST({_MEAN_CENTS} AS DECIMAL(16,2)) AS average_order_value
FROM (SELECT customer_id, count(*) AS n, sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s
      FROM order_store GROUP BY customer_id)
"""

CUSTOMER_ORDERS_SQL = """
SELECT c.customer_id, c.full_name, o.order_id, o.total_amount
FROM customer_store c JOIN order_store o ON c.customer_id = o.customer_id
"""

ORDER_DAYS_SQL = """
SELECT order_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_date FROM order_store
"""

LINE_REVENUE_SQL = """
SELECT order_id, line_no, CAST(quantity * unit_price AS DECIMAL(23,2)) AS line_revenue FROM order_item_store
"""

ORDER_TOTAL_MISMATCH_SQL = """
SELECT o.order_id, o.total_amount, CAST(i.rev AS DECIMAL(38,2)) AS items_revenue,
       CAST(o.total_amount - i.rev AS DECIMAL(38,2)) AS difference
FROM order_store o
JOIN (SELECT order_id, sum(quantity * unit_price) AS rev FROM order_item_store GROUP BY order_id) i
  ON o.order_id = i.order_id
WHERE o.total_amount <> i.rev
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, order_ts, status, total_amount FROM order_store o
WHERE NOT EXISTS (SELECT 1 FROM order_item_store i WHERE i.order_id = o.order_id)
"""

DUPLICATE_EMAILS_SQL = f"""
SELECT email, CAST(count(*) AS BIGINT) AS duplicate_count,
       string_agg(CAST(customer_id AS VARCHAR), ', ' ORDER BY customer_id) AS customer_ids,
       min(signup_date) AS earliest_signup
FROM (SELECT {NORMALIZED_EMAIL_SQL_EXPR} AS email, customer_id, signup_date FROM customer_store)
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

ORPHAN_ORDERS_SQL = """
SELECT order_id, customer_id, order_ts, status, total_amount FROM order_rows o
WHERE o.customer_id IS NULL
   OR (o.customer_id NOT IN (SELECT customer_id FROM customer_store WHERE customer_id IS NOT NULL)
       AND o.customer_id NOT IN (SELECT customer_id FROM customer_rows WHERE customer_id IS NOT NULL))
"""

DUPLICATE_EMAILS_RAW_SQL = f"""
SELECT email, CAST(count(*) AS BIGINT) AS duplicate_count,
       coalesce(string_agg(CAST(customer_id AS VARCHAR), ', ' ORDER BY customer_id), '') AS customer_ids,
       min(signup) AS earliest_signup
FROM (SELECT {NORMALIZED_EMAIL_SQL_EXPR} AS email, customer_id, {signup_date_sql('signup_date')} AS signup
      FROM customer_rows)
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""
