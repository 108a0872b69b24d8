"""Checks the feeds against the targets' constraints before anything is loaded.

Each check is a query returning counts or the offending rows, so a run can refuse a
batch (or quarantine the rows) with the evidence in hand.  Also here: the updates the
insert-only load deliberately ignores, listed so nobody mistakes them for lost data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import (
    cast_money,
    normalize_country_code,
    normalize_email,
    parse_order_ts_utc,
    parse_signup_date,
    parse_whole_number,
    strip_white_space,
)
from ordersmith.operators.constraints import breaking_rows, count_per_column, missing_value_counts, repeated_keys
from ordersmith.operators.joins import missing_parent
from ordersmith.plans.cleaning import judge_customers, kept_customers
from ordersmith.plans.sql_expressions import (
    NORMALIZED_EMAIL_SQL_EXPR,
    country_code_sql,
    money_sql,
    order_ts_sql,
    signup_date_sql,
    strip_sql,
    whole_number_sql,
)
from ordersmith.schema import ALLOWED_STATUSES
from ordersmith.sources.tables import read_table

# Columns each target requires, per feed (country_code may be null; is_active has a default).
REQUIRED_FEED_COLUMNS = {
    "customer_rows": ("customer_id", "email", "full_name", "signup_date"),
    "order_rows": ("order_id", "customer_id", "order_ts", "status", "total_amount", "currency"),
    "order_item_rows": ("order_id", "line_no", "sku", "quantity", "unit_price", "category"),
}

FEED_KEYS = {
    "customer_rows": ("customer_id",),
    "order_rows": ("order_id",),
    "order_item_rows": ("order_id", "line_no"),
}

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, t) for t in REQUIRED_FEED_COLUMNS}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    return _union([missing_value_counts(feeds[t], t, cols) for t, cols in REQUIRED_FEED_COLUMNS.items()])


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    parts = []
    for t, key in FEED_KEYS.items():
        text = F.concat_ws("/", *[F.col(k).cast("string") for k in key])
        found = repeated_keys(feeds[t], key, text)
        parts.append(found.select(F.lit(t).alias("table_name"), "key_value", "rows", "distinct_rows"))
    return _union(parts)


def row_rules_check(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)
    email = strip_white_space("email")
    customers = breaking_rows(feeds["customer_rows"], "customer_rows", {"lower_case_email": email != F.lower(email)})
    orders = breaking_rows(feeds["order_rows"], "order_rows", {"allowed_status": ~F.col("status").isin(*ALLOWED_STATUSES)})
    items = breaking_rows(feeds["order_item_rows"], "order_item_rows", {
        "positive_quantity": parse_whole_number("quantity") <= 0,
        "positive_unit_price": cast_money("unit_price") <= 0,
    })
    return _union([customers, orders, items])


def type_fit_check(spark: SparkSession, folder: str) -> DataFrame:
    feeds = _feeds(spark, folder)

    def unreadable(raw: str, typed) -> F.Column:
        return F.col(raw).isNotNull() & typed.isNull()

    customers = count_per_column(feeds["customer_rows"], "customer_rows", {
        "customer_id": F.col("customer_id").isNotNull() & ~F.col("customer_id").between(INT_MIN, INT_MAX),
        "signup_date": unreadable("signup_date", parse_signup_date("signup_date")),
        "country_code": F.length(normalize_country_code("country_code")) > 2,
    }, "bad_rows")
    orders = count_per_column(feeds["order_rows"], "order_rows", {
        "order_ts": unreadable("order_ts", parse_order_ts_utc("order_ts")),
        "total_amount": unreadable("total_amount", cast_money("total_amount")),
        "currency": F.col("currency").isNotNull() & (F.length("currency") != 3),
    }, "bad_rows")
    items = count_per_column(feeds["order_item_rows"], "order_item_rows", {
        "quantity": unreadable("quantity", parse_whole_number("quantity")),
        "unit_price": unreadable("unit_price", cast_money("unit_price")),
    }, "bad_rows")
    return _union([customers, orders, items])


def unique_email_check(spark: SparkSession, folder: str) -> DataFrame:
    """Kept new customers whose email already belongs to a different stored customer."""
    kept = kept_customers(judge_customers(read_table(spark, folder, "customer_rows")))
    store = read_table(spark, folder, "customer_store")
    return unique_email_conflicts(kept, store)


def unique_email_conflicts(batch: DataFrame, store: DataFrame) -> DataFrame:
    new = missing_parent(
        batch.select(F.col("customer_id").cast("long"), "email"), store, "customer_id"
    )
    stored = store.select(normalize_email("email").alias("email"), F.col("customer_id").alias("stored_customer_id"))
    return new.join(stored, "email", "inner").select("customer_id", "email", "stored_customer_id")


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Feed orders and lines whose parent is neither stored nor anywhere in the feeds."""
    # Repeated keys are dropped once, in the join, so a task holds one set of keys and not one per source.
    customers = _union([read_table(spark, folder, t).select("customer_id") for t in ("customer_store", "customer_rows")])
    orders_known = _union([read_table(spark, folder, t).select("order_id") for t in ("order_store", "order_rows")])
    orders = missing_parent(read_table(spark, folder, "order_rows").select("order_id", "customer_id"), customers, "customer_id")
    items = missing_parent(
        read_table(spark, folder, "order_item_rows").select("order_id", "line_no"), orders_known, "order_id"
    )
    return orders.select(
        F.lit("order_rows").alias("table_name"), "order_id", F.lit(None).cast("int").alias("line_no"),
        F.col("customer_id").alias("parent_id"),
    ).unionByName(items.select(
        F.lit("order_item_rows").alias("table_name"), "order_id", "line_no", F.col("order_id").alias("parent_id"),
    ))


def ignored_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows of stored orders whose status differs from the stored one."""
    sent = read_table(spark, folder, "order_rows").select("order_id", F.col("status").alias("sent_status"), "landed_on")
    stored = read_table(spark, folder, "order_store").select("order_id", F.col("status").alias("stored_status"))
    joined = sent.join(stored, "order_id", "inner")
    return joined.where(~F.col("sent_status").eqNullSafe(F.col("stored_status"))).select(
        "order_id", "stored_status", "sent_status", "landed_on"
    )


def ignored_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows of stored customers that change the email, name or signup date."""
    sent = read_table(spark, folder, "customer_rows").select(
        "customer_id", normalize_email("email").alias("s_email"), F.col("full_name").alias("s_name"),
        parse_signup_date("signup_date").alias("s_signup"), "landed_on",
    )
    stored = read_table(spark, folder, "customer_store").select(
        "customer_id", normalize_email("email").alias("t_email"), F.col("full_name").alias("t_name"),
        F.col("signup_date").alias("t_signup"),
    )
    joined = sent.join(stored, "customer_id", "inner")
    changes = F.array_compact(F.array(
        F.when(~F.col("s_email").eqNullSafe(F.col("t_email")), F.lit("email")),
        F.when(~F.col("s_name").eqNullSafe(F.col("t_name")), F.lit("full_name")),
        F.when(~F.col("s_signup").eqNullSafe(F.col("t_signup")), F.lit("signup_date")),
    ))
    return joined.where(F.size(changes) > 0).select(
        "customer_id", F.array_join(changes, ",").alias("changed_fields"), "landed_on"
    )


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over tables of the same names)


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {strip_sql(c)} = '')"


def _not_null_sql() -> str:
    text = {"email", "full_name", "signup_date", "order_ts", "status", "total_amount", "currency", "sku",
            "quantity", "unit_price", "category"}
    parts = []
    for t, cols in REQUIRED_FEED_COLUMNS.items():
        for c in cols:
            cond = _blank_sql(c) if c in text else f"{c} IS NULL"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({cond}) AS BIGINT) AS missing_rows FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


NOT_NULL_CHECK_SQL = _not_null_sql()

PRIMARY_KEY_CHECK_SQL = """
SELECT 'customer_rows' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (customer_id, email, full_name, signup_date, country_code, is_active, landed_on)) AS BIGINT)
         AS distinct_rows
FROM customer_rows WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'order_rows', CAST(order_id AS VARCHAR), count(*),
       count(DISTINCT (order_id, customer_id, order_ts, status, total_amount, currency, landed_on))
FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_item_rows', CAST(order_id AS VARCHAR) || '/' || CAST(line_no AS VARCHAR), count(*),
       count(DISTINCT (order_id, line_no, sku, quantity, unit_price, category, landed_on))
FROM order_item_rows WHERE order_id IS NOT NULL AND line_no IS NOT NULL GROUP BY order_id, line_no
HAVING count(*) > 1
"""

ROW_RULES_CHECK_SQL = f"""
SELECT 'customer_rows' AS table_name, 'lower_case_email' AS rule,
       CAST(count_if({strip_sql('email')} <> lower({strip_sql('email')})) AS BIGINT) AS breaking_rows FROM customer_rows
UNION ALL
SELECT 'order_rows', 'allowed_status',
       count_if(status NOT IN ('placed', 'shipped', 'cancelled', 'refunded')) FROM order_rows
UNION ALL
SELECT 'order_item_rows', 'positive_quantity', count_if({whole_number_sql('quantity')} <= 0) FROM order_item_rows
UNION ALL
SELECT 'order_item_rows', 'positive_unit_price', count_if({money_sql('unit_price')} <= 0) FROM order_item_rows
"""

TYPE_FIT_CHECK_SQL = f"""
SELECT 'customer_rows' AS table_name, 'customer_id' AS column_name,
       CAST(count_if(customer_id NOT BETWEEN -2147483648 AND 2147483647) AS BIGINT) AS bad_rows FROM customer_rows
UNION ALL SELECT 'customer_rows', 'signup_date',
       count_if(signup_date IS NOT NULL AND {signup_date_sql('signup_date')} IS NULL) FROM customer_rows
UNION ALL SELECT 'customer_rows', 'country_code', count_if(length({country_code_sql('country_code')}) > 2)
       FROM customer_rows
UNION ALL SELECT 'order_rows', 'order_ts', count_if(order_ts IS NOT NULL AND {order_ts_sql('order_ts')} IS NULL)
       FROM order_rows
UNION ALL SELECT 'order_rows', 'total_amount',
       count_if(total_amount IS NOT NULL AND {money_sql('total_amount')} IS NULL) FROM order_rows
UNION ALL SELECT 'order_rows', 'currency', count_if(length(currency) <> 3) FROM order_rows
UNION ALL SELECT 'order_item_rows', 'quantity',
       count_if(quantity IS NOT NULL AND {whole_number_sql('quantity')} IS NULL) FROM order_item_rows
UNION ALL SELECT 'order_item_rows', 'unit_price',
       count_if(unit_price IS NOT NULL AND {money_sql('unit_price')} IS NULL) FROM order_item_rows
"""


def _unique_email_sql() -> str:
    from ordersmith.plans.cleaning import JUDGED_FEEDS_SQL

    return f"""
WITH {JUDGED_FEEDS_SQL}
SELECT k.customer_id, k.e AS email, s.customer_id AS stored_customer_id
FROM jc k JOIN (SELECT customer_id, {NORMALIZED_EMAIL_SQL_EXPR} AS email FROM customer_store) s ON k.e = s.email
WHERE k.reject_reason IS NULL AND k.customer_id NOT IN (SELECT customer_id FROM customer_store)
"""


UNIQUE_EMAIL_CHECK_SQL = _unique_email_sql()

FOREIGN_KEY_CHECK_SQL = """
SELECT 'order_rows' AS table_name, order_id, CAST(NULL AS INTEGER) AS line_no, customer_id AS parent_id
FROM order_rows o
WHERE customer_id IS NULL OR (customer_id NOT IN (SELECT customer_id FROM customer_store)
      AND customer_id NOT IN (SELECT customer_id FROM customer_rows WHERE customer_id IS NOT NULL))
UNION ALL
SELECT 'order_item_rows', order_id, line_no, order_id FROM order_item_rows
WHERE order_id IS NULL OR (order_id NOT IN (SELECT order_id FROM order_store)
      AND order_id NOT IN (SELECT order_id FROM order_rows WHERE order_id IS NOT NULL))
"""

IGNORED_ORDER_UPDATES_SQL = """
SELECT r.order_id, s.status AS stored_status, r.status AS sent_status, r.landed_on
FROM order_rows r JOIN order_store s ON r.order_id = s.order_id
WHERE r.status IS DISTINCT FROM s.status
"""

IGNORED_CUSTOMER_UPDATES_SQL = f"""
SELECT customer_id, changed_fields, landed_on FROM (
  SELECT r.customer_id, r.landed_on,
         concat_ws(',',
           CASE WHEN r.email IS DISTINCT FROM s.email THEN 'email' END,
           CASE WHEN r.full_name IS DISTINCT FROM s.full_name THEN 'full_name' END,
           CASE WHEN r.signup IS DISTINCT FROM s.signup_date THEN 'signup_date' END) AS changed_fields
  FROM (SELECT customer_id, {NORMALIZED_EMAIL_SQL_EXPR} AS email, full_name,
               {signup_date_sql('signup_date')} AS signup, landed_on FROM customer_rows) r
  JOIN (SELECT customer_id, {NORMALIZED_EMAIL_SQL_EXPR} AS email, full_name, signup_date FROM customer_store) s
    ON r.customer_id = s.customer_id
) WHERE changed_fields <> ''
"""
