"""What became of each order of the feed, from the rows sent to the rows stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.plans.cleaning import JudgedBatch
from ordersmith.plans.loading import LOAD_CHAIN_SQL, Targets, load_batch, written_rows
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import read_table


def _tally(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("order_id").agg(F.count("*").alias(name))


def trace_orders(order_rows: DataFrame, item_rows: DataFrame, stored_before: DataFrame, written: DataFrame, kept: DataFrame,
                 items_after: DataFrame) -> DataFrame:
    """One row per order id of ``order_rows``, with its outcome and its lines.

    The outcome is the first that applies: ``already_stored`` before the load, ``written``
    by it, ``refused`` by it though cleaning kept a row, or ``rejected`` by cleaning.
    ``lines_sent`` counts the rows of ``item_rows`` and ``lines_stored`` those of the
    items target after the load.  All frames are counted by order before they are joined.
    """
    traced = _tally(order_rows.where(F.col("order_id").isNotNull()), "rows_sent")
    for rows, name in ((stored_before, "stored"), (written, "written"), (kept, "kept"), (item_rows, "lines_sent"), (items_after, "lines_stored")):
        traced = traced.join(_tally(rows, name), "order_id", "left")
    outcome = F.when(F.col("stored") > 0, "already_stored").when(F.col("written") > 0, "written").when(F.col("kept") > 0, "refused")
    return traced.select("order_id", "rows_sent", outcome.otherwise("rejected").alias("outcome"),
                         *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines_sent", "lines_stored")])


def trace_feed_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load the feeds of ``folder`` into targets over its store, then trace the feed's orders."""
    work = new_work_dir(spark, "trace")
    targets = Targets.at(f"{work}/targets", snapshots_folder=folder)
    kept = JudgedBatch.from_folder(spark, folder, stage_dir=work).kept()
    loads = load_batch(spark, kept, targets, work)
    return trace_orders(
        read_table(spark, folder, "order_rows"), read_table(spark, folder, "order_item_rows"), read_table(spark, folder, "order_store"),
        written_rows(loads["orders"][1]), kept["order_rows"], targets.order_items.inserted(spark),
    )


TRACE_FEED_ORDERS_SQL = f"""
WITH {LOAD_CHAIN_SQL},
sent AS (SELECT order_id, count(*) AS rows_sent FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id),
lines AS (SELECT order_id, count(*) AS n FROM order_item_rows GROUP BY order_id),
stored AS (SELECT order_id, count(*) AS n FROM ti GROUP BY order_id)
SELECT s.order_id, s.rows_sent,
       CASE WHEN s.order_id IN (SELECT order_id FROM order_store) THEN 'already_stored'
            WHEN s.order_id IN (SELECT order_id FROM wo) THEN 'written'
            WHEN s.order_id IN (SELECT order_id FROM ko) THEN 'refused' ELSE 'rejected' END AS outcome,
       coalesce(l.n, 0) AS lines_sent, coalesce(t.n, 0) AS lines_stored
FROM sent s LEFT JOIN lines l USING (order_id) LEFT JOIN stored t USING (order_id)
"""
