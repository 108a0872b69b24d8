"""Single-rule views of the feeds: projections, filters, parent checks and keep-latest.

Each job applies one of the loader's rules on its own to a whole feed table, which is
how a source team checks what a rule keeps before the full cleaning runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import cast_money, is_valid_email, normalize_email, parse_signup_date, parse_whole_number
from ordersmith.functions.json_lines import is_json_object, is_plain_json_object
from ordersmith.functions.text import is_blank
from ordersmith.operators.dedup import keep_best
from ordersmith.operators.filters import drop_non_positive, keep_true, keep_values, project
from ordersmith.operators.joins import keep_with_parent
from ordersmith.plans.sql_expressions import (
    NORMALIZED_EMAIL_SQL_EXPR,
    money_sql,
    signup_date_sql,
    valid_email_sql,
    whole_number_sql,
)
from ordersmith.schema import ALLOWED_STATUSES, CUSTOMERS
from ordersmith.sources.tables import read_table


def customers_in_target_shape(spark: SparkSession, folder: str) -> DataFrame:
    """The customers feed cut to the target's six columns, in target order, untouched."""
    return project(read_table(spark, folder, "customer_rows"), CUSTOMERS.columns)


def customers_with_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "customer_rows").withColumn("email", normalize_email("email"))
    return keep_true(rows, is_valid_email(F.col("email"))).select("customer_id", "email", "landed_on")


def orders_with_allowed_status(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "order_rows")
    return keep_values(rows, "status", ALLOWED_STATUSES).select("order_id", "status", "landed_on")


def lines_with_positive_values(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "order_item_rows")
    kept = drop_non_positive(rows, parse_whole_number("quantity"), cast_money("unit_price"))
    return kept.select("order_id", "line_no", "quantity", "unit_price", "landed_on")


def orders_with_feed_customer(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "order_rows").select("order_id", "customer_id", "landed_on")
    return keep_with_parent(orders, read_table(spark, folder, "customer_rows"), "customer_id")


def lines_with_feed_order(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "order_item_rows").select("order_id", "line_no", "sku", "landed_on")
    return keep_with_parent(lines, read_table(spark, folder, "order_rows"), "order_id")


def latest_signup_per_email(customer_rows: DataFrame) -> DataFrame:
    """One row per normalised email: latest readable signup, then highest id, then text.

    Candidates are every row with a non-null normalised email, valid or not.
    """
    rows = customer_rows.withColumns({
        "email_norm": normalize_email("email"),
        "signup_parsed": parse_signup_date("signup_date"),
    }).where(F.col("email_norm").isNotNull())
    order = ["signup_parsed", "customer_id", "landed_on", "full_name", "country_code", "is_active"]
    best = keep_best(rows, ["email_norm"], order)
    return best.select(
        F.col("email_norm").alias("email"),
        F.col("_order1").alias("customer_id"),
        F.col("_order0").alias("signup_date"),
        F.col("_order2").alias("landed_on"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines of JSON Lines files that aren't exactly one JSON object; blank lines are none.

    Nearly every line of a sound feed is settled in the JVM.  Only the others go to a
    Python worker, which tests them in full.
    """
    return lines.where(~is_blank("line")).where(~is_plain_json_object("line")).where(~is_json_object("line"))


def malformed_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_lines(read_table(spark, folder, "order_json_lines")).select("line_id", "landed_on", "source_file", "line")


def latest_signup_report(spark: SparkSession, folder: str) -> DataFrame:
    return latest_signup_per_email(read_table(spark, folder, "customer_rows"))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over tables of the same names)

CUSTOMERS_IN_TARGET_SHAPE_SQL = """
SELECT customer_id, email, full_name, signup_date, country_code, is_active FROM customer_rows
"""

CUSTOMERS_WITH_VALID_EMAIL_SQL = f"""
SELECT customer_id, email, landed_on
FROM (SELECT customer_id, {NORMALIZED_EMAIL_SQL_EXPR} AS email, landed_on FROM customer_rows)
WHERE {valid_email_sql('email')}
"""

ORDERS_WITH_ALLOWED_STATUS_SQL = """
SELECT order_id, status, landed_on FROM order_rows WHERE status IN ('placed', 'shipped', 'cancelled', 'refunded')
"""

LINES_WITH_POSITIVE_VALUES_SQL = f"""
SELECT order_id, line_no, quantity, unit_price, landed_on FROM order_item_rows
WHERE NOT (coalesce({whole_number_sql('quantity')} <= 0, false) OR coalesce({money_sql('unit_price')} <= 0, false))
"""

ORDERS_WITH_FEED_CUSTOMER_SQL = """
SELECT order_id, customer_id, landed_on FROM order_rows o
WHERE EXISTS (SELECT 1 FROM customer_rows c WHERE c.customer_id = o.customer_id)
"""

LINES_WITH_FEED_ORDER_SQL = """
SELECT order_id, line_no, sku, landed_on FROM order_item_rows i
WHERE EXISTS (SELECT 1 FROM order_rows o WHERE o.order_id = i.order_id)
"""

LATEST_SIGNUP_SQL = f"""
SELECT email, customer_id, signup_date, landed_on FROM (
  SELECT email, customer_id, signup_date, landed_on,
         row_number() OVER (PARTITION BY email ORDER BY signup_date DESC NULLS LAST, customer_id DESC NULLS LAST,
                            landed_on DESC NULLS LAST, full_name DESC NULLS LAST, country_code DESC NULLS LAST,
                            is_active DESC NULLS LAST) AS rn
  FROM (SELECT {NORMALIZED_EMAIL_SQL_EXPR} AS email, customer_id, {signup_date_sql('signup_date')} AS signup_date,
               landed_on, full_name, country_code, is_active FROM customer_rows)
  WHERE email IS NOT NULL
) WHERE rn = 1
"""
