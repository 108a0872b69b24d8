"""Bring the status of stored orders up to date with what the orders feed says.

The load only inserts, so an order that is sent again with a new status keeps its old one
in the target.  This job applies those statuses.  A change carries the day it landed on,
and the latest day wins whatever order feeds are applied in: applying a feed twice, or an
older one late, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.plans.loading import Targets, stage
from ordersmith.schema import ALLOWED_STATUSES
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import Target, read_table


def newest_statuses(order_rows: DataFrame) -> DataFrame:
    """(order_id, version, status): each order's status by its latest landing day.

    Only the four allowed statuses count, exactly as written.  Of one day's, the one that
    comes last in an order's life wins.
    """
    steps = F.array(*[F.lit(s) for s in ALLOWED_STATUSES])
    step = F.array_position(steps, F.col("status")).cast("int")
    sent = order_rows.where(F.col("order_id").isNotNull() & F.col("status").isin(*ALLOWED_STATUSES))
    newest = sent.groupBy("order_id").agg(F.max(F.struct("landed_on", step.alias("step"))).alias("version"))
    return newest.withColumn("status", F.element_at(steps, F.col("version.step")))


def apply_order_updates(spark: SparkSession, order_rows: DataFrame, orders: Target, work_dir: str) -> int:
    """Give stored orders their newest status; returns how many orders' status changed.

    That number is also kept in ``updates`` below ``work_dir``.  Published views show the
    new statuses once they are published again.
    """
    newest, applied = newest_statuses(order_rows), orders.latest_changes(spark)
    if applied is not None:
        applied = applied.select("order_id", F.col("version").alias("applied"))
        newest = newest.join(applied, "order_id", "left").where("applied is null or version > applied")
    stored = orders.read(spark).select("order_id", F.col("status").alias("replaced"))
    due = stage(newest.join(stored, "order_id").select("order_id", "version", "status", "replaced"), f"{work_dir}/staged/order_updates")
    counts = due.agg(F.count("*").alias("due"), F.count_if(F.expr("status != replaced")).alias("changed")).first()
    if counts["due"]:
        orders.change(due.withColumn("changed", F.struct("status")))
    record = spark.createDataFrame([("orders", counts["changed"])], "table_name string, rows_changed long")
    record.write.mode("append").parquet(f"{work_dir}/updates")
    return counts["changed"]


def apply_order_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The orders target after the feed's statuses have been applied to the stored orders of ``folder``."""
    work = new_work_dir(spark, "order-updates")
    orders = Targets.at(f"{work}/targets", snapshots_folder=folder).orders
    apply_order_updates(spark, read_table(spark, folder, "order_rows"), orders, work)
    return orders.read(spark)


APPLY_ORDER_UPDATES_SQL = """
WITH newest AS (
  SELECT order_id, status FROM (
    SELECT order_id, status, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_on DESC, list_position(['placed', 'shipped', 'cancelled', 'refunded'], status) DESC) AS nth
    FROM order_rows WHERE status IN ('placed', 'shipped', 'cancelled', 'refunded'))
  WHERE nth = 1
)
SELECT o.order_id, o.customer_id, o.order_ts, coalesce(n.status, o.status) AS status, o.total_amount, o.currency
FROM order_store o LEFT JOIN newest n ON n.order_id = o.order_id
"""
