"""Insert-only loads: reference results, idempotence, all-or-nothing and resume."""

import pytest
from oracle import assert_same

from ordersmith.plans import loading


@pytest.mark.parametrize("job,sql", [
    (loading.load_customers_job, loading.LOAD_CUSTOMERS_SQL),
    (loading.load_orders_job, loading.LOAD_ORDERS_SQL),
    (loading.load_order_items_job, loading.LOAD_ORDER_ITEMS_SQL),
], ids=["customers", "orders", "order_items"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loads_match_reference(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    result = job(spark, folder)
    assert_same(result, folder, sql)
    key = {"load_customers_job": ["customer_id"], "load_orders_job": ["order_id"],
           "load_order_items_job": ["order_id", "line_no"]}[job.__name__]
    assert result.groupBy(*key).count().where("count > 1").count() == 0


def test_reload_adds_nothing(spark, sf01):
    rows = {r.table_name: r for r in loading.reload_noop_job(spark, sf01).collect()}
    assert set(rows) == {"customers", "orders", "order_items"}
    for r in rows.values():
        assert r.written_first > 0
        assert r.written_second == 0
        assert r.rows_after_first == r.rows_after_second


def test_all_or_nothing_leaves_targets_unchanged_on_violation(spark, sf01):
    rows = loading.load_all_or_nothing_job(spark, sf01).collect()
    assert {r.outcome for r in rows} == {"unchanged"}
    assert all(r.rows_before == r.rows_after for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refusals_match_reference(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(loading.load_refusals_job(spark, folder), folder, loading.LOAD_REFUSALS_SQL)


def test_concurrent_runs_store_each_key_once(spark, sf001):
    rows = {r.table_name: r for r in loading.concurrent_loads_job(spark, sf001).collect()}
    assert set(rows) == {"customers", "orders", "order_items"}
    for r in rows.values():
        assert r.repeated_keys == 0
        assert r.rows_after == r.distinct_keys
        assert r.written_by_first + r.written_by_second > 0
