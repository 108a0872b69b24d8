"""Top spenders and top products estimated from bounded-size summaries.

These answer the same questions as the top-ten reports while each task holds at most a
fixed number of counters, however many customers or products there are.  See
:mod:`ordersmith.operators.approx` for the error bound and how it is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import line_revenue
from ordersmith.operators.approx import approx_top_k
from ordersmith.sources.tables import read_table


def approx_top_customers(orders: DataFrame, k: int = 10, capacity: int = 256) -> DataFrame:
    sums = {"est_spend": F.col("total_amount"), "est_orders": F.lit(1).cast("long")}
    return approx_top_k(orders, ["customer_id"], "est_spend", k, sums, capacity=capacity)


def approx_top_skus(items: DataFrame, k: int = 10, capacity: int = 256) -> DataFrame:
    sums = {"est_revenue": line_revenue(), "est_units": F.col("quantity").cast("long")}
    return approx_top_k(items, ["sku", "category"], "est_revenue", k, sums, capacity=capacity)


def approx_top_customers_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_customers(read_table(spark, folder, "order_store"))


def approx_top_skus_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_skus(read_table(spark, folder, "order_item_store"))
