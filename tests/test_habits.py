"""SKUs bought together and customers who come back."""

import datetime as dt

import pytest
from oracle import assert_same

from ordersmith.plans import habits


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_reference(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(habits.skus_bought_together_report(spark, folder), folder, habits.SKUS_BOUGHT_TOGETHER_SQL)
    assert_same(habits.customer_retention_report(spark, folder), folder, habits.CUSTOMER_RETENTION_SQL)


def test_pairs_count_once_per_order(spark):
    # Four orders made up for the test; order 3 has one SKU only, and order 4 none that is known.
    lines = [(1, "b"), (1, "a"), (1, "a"), (1, "A"), (2, "a"), (2, "b"), (3, "b"), (4, None)]
    found = habits.skus_bought_together(spark.createDataFrame(lines, "order_id long, sku string")).collect()
    assert sorted(map(tuple, found)) == [("A", "a", 1, 4 / 2), ("A", "b", 1, 4 / 3), ("a", "b", 2, 2 * 4 / 6)]


def test_sku_in_every_order_is_counted_in_tasks_that_follow_orders(spark):
    # A SKU made up for the test that 3,000 orders share, each with one SKU of ten.
    lines = spark.range(3000).selectExpr("id AS order_id", "explode(array('hot', concat('s', id % 10))) AS sku")
    found = habits.skus_bought_together(lines).collect()
    assert sorted(r.orders_together for r in found) == [300] * 10 and {r.lift for r in found} == {1.0}


def test_months_follow_utc_whatever_the_session(spark):
    at = lambda *parts: dt.datetime(*parts, tzinfo=dt.timezone.utc)
    # Made up: customer 1 orders in the last hour of January and in March, customer 2 in January twice.
    rows = [(1, at(2024, 1, 31, 23, 30)), (1, at(2024, 3, 1, 0, 30)), (2, at(2024, 1, 2)), (2, at(2024, 1, 3)), (3, at(2023, 12, 31, 23, 59))]
    orders = spark.createDataFrame(rows, "customer_id long, order_ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = sorted(map(tuple, habits.customer_retention(orders).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [(dt.date(2023, 12, 1), 0, 1, 1.0), (dt.date(2024, 1, 1), 0, 2, 1.0), (dt.date(2024, 1, 1), 2, 1, 0.5)]
