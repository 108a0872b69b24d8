"""Take back a faulty day's delivery after it has been loaded.

A delivery reaches further than its own rows.  Orders of other days may depend on a
customer that came with it, and its rows may have displaced others, or made them
conflict.  So the feeds are judged and loaded anew without that day, next to the targets,
which are then restated to what this load gives.  Rows that the targets held before any
load (their snapshots) stay.

The targets are locked meanwhile, so that no load's rows are lost between the two.  A
withdrawal that stops part way is completed by running it again.
"""

from __future__ import annotations

import datetime
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.plans.cleaning import judged_rows
from ordersmith.plans.job import TARGET_OF, feeds_from_tables, load_feeds
from ordersmith.plans.loading import LOAD_CHAIN_SQL, Targets, quarantine_load_violations, stage
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import ReplacedTable, Target, TargetLock

FAULTY_DAY = datetime.date(2024, 6, 5)


def _differences(name: str, before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """(table_name, change, row_id, line_no) of the whole rows that only one of the two has."""
    def only_in(rows: DataFrame, others: DataFrame, change: str) -> DataFrame:
        line_no = F.col("line_no") if "line_no" in key else F.lit(0)
        return rows.subtract(others).select(
            F.lit(name).alias("table_name"), F.lit(change).alias("change"), F.col(key[0]).alias("row_id"), line_no.alias("line_no"))

    return only_in(before, after, "removed").unionByName(only_in(after, before, "added"))


def withdraw_landing_day(spark: SparkSession, feeds: dict[str, DataFrame], day: datetime.date, targets: Targets,
                         loaded_run: str, work_dir: str) -> DataFrame:
    """Leave ``targets`` as if nothing had landed on ``day``; one row per row removed or added.

    ``feeds`` are all feeds that were loaded so far, and ``loaded_run`` is the work folder
    of the load, whose quarantine changes in the same way.  Orders and lines may be given as
    that load judged them, so that their texts aren't read again.  Rows without a landing day
    stay.  Withdrawing a day again changes nothing.
    """
    with ExitStack() as stack:
        locks = [stack.enter_context(TargetLock(spark, t.path)) for t in targets.by_name().values()]
        others = {table: rows.where(~F.col("landed_on").eqNullSafe(F.lit(day))) for table, rows in feeds.items()}
        anew = Targets(*[replace(t, path=f"{work_dir}/targets/{name}") for name, t in targets.by_name().items()])
        load_feeds(spark, others, anew, f"{work_dir}/load")

        pairs: dict[str, tuple[Target, Target]] = {name: (t, anew.by_name()[name]) for name, t in targets.by_name().items()}
        found = {name: stage(_differences(name, old.appended(spark), new.appended(spark), old.key), f"{work_dir}/differences/{name}")
                 for name, (old, new) in pairs.items()}
        for lock in locks:
            lock.check()
        for name, (old, new) in pairs.items():
            if not found[name].isEmpty():
                old.restate(new.appended(spark))
        for table, name in TARGET_OF.items():
            ReplacedTable(f"{loaded_run}/rejects/{table}").replace(ReplacedTable(f"{work_dir}/load/rejects/{table}").read(spark))
            quarantine_load_violations(spark.read.parquet(f"{work_dir}/load/staged/{name}"), f"{loaded_run}/quarantine/{name}")
    return found["customers"].unionByName(found["orders"]).unionByName(found["order_items"])


def withdraw_landing_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job on the feeds of ``folder``, then take back what landed on FAULTY_DAY."""
    work = new_work_dir(spark, "withdrawal")
    targets, feeds = Targets.at(f"{work}/targets", snapshots_folder=folder), feeds_from_tables(spark, folder)
    load_feeds(spark, feeds, targets, f"{work}/load")
    feeds |= {table: judged_rows(spark, f"{work}/load", table) for table in ("order_rows", "order_item_rows")}
    return withdraw_landing_day(spark, feeds, FAULTY_DAY, targets, f"{work}/load", f"{work}/withdrawal")


_LOADED_SQL = """
  SELECT 'customers' AS table_name, customer_id AS row_id, 0 AS line_no, CAST(to_json(tc) AS VARCHAR) AS whole FROM tc
  UNION ALL SELECT 'orders', order_id, 0, CAST(to_json(tor) AS VARCHAR) FROM tor
  UNION ALL SELECT 'order_items', order_id, line_no, CAST(to_json(ti) AS VARCHAR) FROM ti
"""


def _without_day(name: str) -> str:
    return f"{name} AS (SELECT * FROM main.{name} WHERE landed_on IS DISTINCT FROM DATE '{FAULTY_DAY}')"


WITHDRAW_LANDING_DAY_SQL = f"""
WITH loaded AS (WITH {LOAD_CHAIN_SQL} {_LOADED_SQL}),
anew AS (WITH {", ".join(_without_day(name) for name in TARGET_OF)}, {LOAD_CHAIN_SQL} {_LOADED_SQL})
SELECT table_name, 'removed' AS change, row_id, line_no FROM (SELECT * FROM loaded EXCEPT SELECT * FROM anew)
UNION ALL
SELECT table_name, 'added', row_id, line_no FROM (SELECT * FROM anew EXCEPT SELECT * FROM loaded)
"""
