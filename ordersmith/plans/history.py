"""Every status that an order has had, with the days it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.schema import ALLOWED_STATUSES
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import ReplacedTable, read_table


def order_status_history(stored: DataFrame, order_rows: DataFrame) -> DataFrame:
    """One row per order and period of one status, numbered in time.

    The stored status comes first and has no start.  Then each landing day's status counts:
    of the allowed ones that were sent, the one that comes last in an order's life.  Days
    are reduced to one row before they are put in order, so an order that is sent very often
    stays small.
    """
    steps = F.array(*[F.lit(s) for s in ALLOWED_STATUSES])
    sent = order_rows.where(F.col("order_id").isNotNull() & F.col("status").isin(*ALLOWED_STATUSES))
    daily = sent.groupBy("order_id", "landed_on").agg(F.max(F.array_position(steps, F.col("status"))).cast("int").alias("step"))
    days = daily.select("order_id", F.lit(1).alias("sent"), F.col("landed_on").alias("valid_from"), F.element_at(steps, F.col("step")).alias("status"))
    first = stored.select("order_id", F.lit(0).alias("sent"), F.lit(None).cast("date").alias("valid_from"), "status")
    order = Window.partitionBy("order_id").orderBy("sent", "valid_from")
    starts = first.unionByName(days).withColumn("before", F.lag("status").over(order)).where("before is null or before != status")
    return starts.select("order_id", F.row_number().over(order).alias("version"), "status", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def order_status_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all orders in ``folder`` to a table of its own and return it."""
    table = ReplacedTable(f"{new_work_dir(spark, 'history')}/order_status_history")
    table.replace(order_status_history(read_table(spark, folder, "order_store"), read_table(spark, folder, "order_rows")))
    return table.read(spark)


ORDER_STATUS_HISTORY_SQL = """
WITH steps AS (SELECT unnest(['placed', 'shipped', 'cancelled', 'refunded']) AS status, unnest([1, 2, 3, 4]) AS step),
days AS (
  SELECT order_id, landed_on, max_by(status, step) AS status FROM order_rows JOIN steps USING (status)
  WHERE order_id IS NOT NULL GROUP BY order_id, landed_on
),
statuses AS (
  SELECT order_id, CAST(NULL AS DATE) AS valid_from, status FROM order_store UNION ALL SELECT order_id, landed_on, status FROM days
),
starts AS (
  SELECT * FROM statuses
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, status, valid_from, lead(valid_from) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
"""
