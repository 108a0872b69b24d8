"""The whole job's building blocks: views, after-load reports, resume, day-by-day loading."""

import pytest
from oracle import assert_same

from ordersmith.plans import loading
from ordersmith.plans.loading import Targets
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import read_table


def test_resume_writes_missing_lines_once(spark, sf01):
    assert_same(loading.resume_interrupted_load_job(spark, sf01), sf01, loading.RESUME_INTERRUPTED_LOAD_SQL)
    work = new_work_dir(spark, "resume-twice")
    target = Targets.at(f"{work}/targets", snapshots_folder=sf01).order_items
    rows, orders = read_table(spark, sf01, "order_item_rows"), read_table(spark, sf01, "order_store")
    first, _ = loading.resume_item_load(spark, rows, orders, target, f"{work}/1")
    second, _ = loading.resume_item_load(spark, rows, orders, target, f"{work}/2")
    assert first.written > 0 and second.written == 0
    assert target.read(spark).groupBy("order_id", "line_no").count().where("count > 1").count() == 0


def test_reload_and_all_or_nothing_match_reference(spark, sf01):
    assert_same(loading.reload_noop_job(spark, sf01), sf01, loading.RELOAD_NOOP_SQL)
    assert_same(loading.load_all_or_nothing_job(spark, sf01), sf01, loading.LOAD_ALL_OR_NOTHING_SQL)
