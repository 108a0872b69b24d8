"""Per-field views of the feeds: each typed value next to the text it was read from.

These jobs expose the column helpers one at a time over a whole feed table, so a
source team can see exactly how each value is read.  Every input row gives one output
row, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import (
    cast_money,
    coerce_is_active,
    is_valid_email,
    normalize_country_code,
    normalize_email,
    parse_order_ts_utc,
    parse_signup_date,
)
from ordersmith.plans.sql_expressions import (
    NORMALIZED_EMAIL_SQL_EXPR,
    active_flag_sql,
    country_code_sql,
    money_sql,
    order_ts_sql,
    signup_date_sql,
    valid_email_sql,
)
from ordersmith.sources.tables import read_table


def normalized_emails(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "customer_rows")
    return rows.select("customer_id", F.col("email").alias("raw_email"), normalize_email("email").alias("email"))


def email_matches(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "customer_rows")
    email = normalize_email("email")
    return rows.select("customer_id", email.alias("email"), is_valid_email(email).alias("is_valid"))


def signup_dates(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "customer_rows")
    return rows.select(
        "customer_id", F.col("signup_date").alias("signup_text"), parse_signup_date("signup_date").alias("signup_date")
    )


def order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "order_rows")
    return rows.select("order_id", F.col("order_ts").alias("order_ts_text"), parse_order_ts_utc("order_ts").alias("order_ts"))


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "customer_rows")
    return rows.select(
        "customer_id", F.col("country_code").alias("country_text"), normalize_country_code("country_code").alias("country_code")
    )


def active_flags(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "customer_rows")
    return rows.select("customer_id", F.col("is_active").alias("active_text"), coerce_is_active("is_active").alias("is_active"))


def order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "order_rows")
    return rows.select("order_id", F.col("total_amount").alias("amount_text"), cast_money("total_amount").alias("total_amount"))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over tables of the same names)


NORMALIZED_EMAILS_SQL = f"""
SELECT customer_id, email AS raw_email, {NORMALIZED_EMAIL_SQL_EXPR} AS email FROM customer_rows
"""

EMAIL_MATCHES_SQL = f"""
SELECT customer_id, email, {valid_email_sql('email')} AS is_valid
FROM (SELECT customer_id, {NORMALIZED_EMAIL_SQL_EXPR} AS email FROM customer_rows)
"""

SIGNUP_DATES_SQL = f"""
SELECT customer_id, signup_date AS signup_text, {signup_date_sql('signup_date')} AS signup_date FROM customer_rows
"""

ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id, order_ts AS order_ts_text, {order_ts_sql('order_ts')} AS order_ts FROM order_rows
"""

COUNTRY_CODES_SQL = f"""
SELECT customer_id, country_code AS country_text, {country_code_sql('country_code')} AS country_code FROM customer_rows
"""

ACTIVE_FLAGS_SQL = f"""
SELECT customer_id, is_active AS active_text, {active_flag_sql('is_active')} AS is_active FROM customer_rows
"""

ORDER_AMOUNTS_SQL = f"""
SELECT order_id, total_amount AS amount_text, {money_sql('total_amount')} AS total_amount FROM order_rows
"""
