"""Load quarantined orders and lines whose missing parent is stored by now.

Orders often land before their customer, and lines before their order.  Cleaning rejects
them for that, and nothing sends them again.  A replay judges these rows anew, this time
against the targets: orders first, so that lines find the orders that have just been
loaded.  Rows that pass leave the quarantine and are loaded like any other batch, which
skips keys that are stored and sets conflicting rows aside.  The others stay as they are.

The load comes before the quarantine is replaced.  A replay that stops between the two is
completed by the next one, which finds the keys stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import line_revenue
from ordersmith.plans.cleaning import FEED_COLUMNS, judge_order_items, judge_orders, kept_order_items, kept_orders
from ordersmith.plans.job import feeds_from_tables, load_feeds
from ordersmith.plans.loading import LOAD_CHAIN_SQL, Targets, load_table, quarantine_load_violations, stage, written_rows
from ordersmith.schema import ORDER_ITEMS, ORDERS, TableSpec
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import ReplacedTable, Target


def _release(spark: SparkSession, quarantine: ReplacedTable, missing: str, judge: Callable, kept: Callable, parents: DataFrame,
             spec: TableSpec, target: Target, work_dir: str) -> DataFrame:
    """Load the rows rejected as ``missing`` that pass ``judge`` now; returns the rows written to ``target``."""
    held = quarantine.read(spark)
    columns = held.columns
    judged = stage(judge(held.where(F.col("reject_reason") == missing), parents), f"{work_dir}/judged/{spec.name}")
    _, staged = load_table(spark, kept(judged), spec, target, work_dir, parents=parents)
    quarantine_load_violations(staged, f"{work_dir}/quarantine/{spec.name}")
    if not judged.where("_kept > 0").isEmpty():
        staying = judged.where("_kept = 0").withColumn("reject_reason", F.lit(missing))
        others = held.where(~F.col("reject_reason").eqNullSafe(missing))
        quarantine.replace(others.unionByName(staying.select(*columns)))
    return written_rows(staged)


def replay_quarantine(spark: SparkSession, rejects: str, targets: Targets, work_dir: str) -> DataFrame:
    """Replay the quarantine below ``rejects``; one row per row that it adds to a target.

    ``amount`` is an order's total, or a line's quantity times its price.  ``line_no`` is 0
    for orders.
    """
    orders = _release(spark, ReplacedTable(f"{rejects}/order_rows"), "unknown_customer", judge_orders, kept_orders,
                      targets.customers.inserted(spark).select("customer_id"), ORDERS, targets.orders, work_dir)
    lines = _release(spark, ReplacedTable(f"{rejects}/order_item_rows"), "unknown_order", judge_order_items, kept_order_items,
                     targets.orders.inserted(spark).select("order_id"), ORDER_ITEMS, targets.order_items, work_dir)
    money = "decimal(23,2)"
    return orders.select(
        F.lit("orders").alias("table_name"), "order_id", F.lit(0).alias("line_no"), F.col("total_amount").cast(money).alias("amount"),
    ).unionByName(lines.select(
        F.lit("order_items").alias("table_name"), "order_id", "line_no", line_revenue("quantity", "unit_price").cast(money).alias("amount"),
    ))


def replay_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job on the feeds of ``folder``, then replay what it has put into quarantine."""
    work = new_work_dir(spark, "replay")
    targets = Targets.at(f"{work}/targets", snapshots_folder=folder)
    load_feeds(spark, feeds_from_tables(spark, folder), targets, f"{work}/load")
    return replay_quarantine(spark, f"{work}/load/rejects", targets, f"{work}/replay")


REPLAY_QUARANTINE_SQL = f"""
WITH {LOAD_CHAIN_SQL},
ro AS (
  SELECT DISTINCT order_id, customer_id, ts, status, amt, currency FROM jo
  WHERE reject_reason = 'unknown_customer' AND customer_id IN (SELECT customer_id FROM tc)
    AND order_id IS NOT NULL AND ts IS NOT NULL AND amt IS NOT NULL AND length(currency) = 3
    AND order_id NOT IN (SELECT order_id FROM tor)
),
added_orders AS (SELECT * FROM ro WHERE order_id NOT IN (SELECT order_id FROM ro GROUP BY order_id HAVING count(*) > 1)),
rl AS (
  SELECT DISTINCT order_id, line_no, sku, qty, price, category FROM ji
  WHERE reject_reason = 'unknown_order'
    AND (order_id IN (SELECT order_id FROM tor) OR order_id IN (SELECT order_id FROM added_orders))
    AND line_no IS NOT NULL AND sku IS NOT NULL AND category IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ti WHERE ti.order_id = ji.order_id AND ti.line_no = ji.line_no)
)
SELECT 'orders' AS table_name, order_id, CAST(0 AS INTEGER) AS line_no, CAST(amt AS DECIMAL(23,2)) AS amount FROM added_orders
UNION ALL
SELECT 'order_items', order_id, line_no, CAST(qty * price AS DECIMAL(23,2))
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, line_no) AS variants FROM rl) WHERE variants = 1
"""
