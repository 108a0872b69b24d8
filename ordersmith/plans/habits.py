"""What customers buy together, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions import utc_day
from ordersmith.sources.tables import read_table


def skus_bought_together(lines: DataFrame) -> DataFrame:
    """Each pair of SKUs that some order holds, the number of such orders, and the pair's lift.

    Lift says how much more often the two meet than if orders held them independently.  A
    SKU counts once per order.  Pairs are made order by order, never from all orders of a
    SKU, and are counted before they are shuffled, so a SKU that is in very many orders
    costs no more than its lines.
    """
    held = lines.where("order_id is not null and sku is not null").select("order_id", "sku").distinct()
    pairs = held.withColumnRenamed("sku", "sku_a").join(held.withColumnRenamed("sku", "sku_b"), "order_id").where("sku_a < sku_b")
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_together"))
    holding = held.groupBy("sku").agg(F.count("*").alias("orders"))
    orders = lines.agg(F.count_distinct("order_id")).scalar()
    return (
        together.join(holding.select(F.col("sku").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
        .join(holding.select(F.col("sku").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
        .select("sku_a", "sku_b", "orders_together",
                (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order in that month and in later ones.

    Months are calendar months in UTC.  A customer's months are gathered in one small
    array, however many orders they have.
    """
    month = F.trunc(utc_day("order_ts"), "month")
    customers = orders.where("customer_id is not null and order_ts is not null").groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    months_later = F.months_between("month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", months_later.alias("months_later")).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("active_customers") / size)


def skus_bought_together_report(spark: SparkSession, folder: str) -> DataFrame:
    return skus_bought_together(read_table(spark, folder, "order_item_store"))


def customer_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    return customer_retention(read_table(spark, folder, "order_store"))


SKUS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, sku FROM order_item_store),
holding AS (SELECT sku, count(*) AS orders FROM held GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_item_store)
         / (CAST(any_value(ha.orders) AS DOUBLE) * any_value(hb.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN holding ha ON ha.sku = a.sku JOIN holding hb ON hb.sku = b.sku
GROUP BY a.sku, b.sku
"""

CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM order_store),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS customers FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_later,
       count(*) AS active_customers, count(*) / any_value(s.customers) AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY ALL
"""
