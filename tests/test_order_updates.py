"""Statuses of stored orders, brought up to date from the feed."""

import datetime as dt

import pytest
from oracle import assert_same

from ordersmith.plans import order_updates
from ordersmith.plans.loading import Targets
from ordersmith.session import new_work_dir

DAY = [dt.date(2024, 5, day) for day in range(1, 6)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_match_reference(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(order_updates.apply_order_updates_job(spark, folder), folder, order_updates.APPLY_ORDER_UPDATES_SQL)


def feed(spark, *rows):
    return spark.createDataFrame(list(rows), "order_id long, status string, landed_on date")


@pytest.fixture
def shop(spark):
    """Targets with three stored orders made up for the test, all placed."""
    work = new_work_dir(spark, "updates-test")
    targets = Targets.at(f"{work}/targets")
    targets.orders.append(spark.range(1, 4).selectExpr(
        "id AS order_id", "7 AS customer_id", "timestamp'2024-04-01 10:00:00' AS order_ts", "'placed' AS status",
        "CAST(5 AS DECIMAL(12,2)) AS total_amount", "'EUR' AS currency"))
    return work, targets


def statuses(spark, targets):
    return {r.order_id: r.status for r in targets.orders.read(spark).collect()}


def test_latest_day_wins_in_whatever_order_feeds_are_applied(spark, shop):
    work, targets = shop
    new = feed(spark, (1, "shipped", DAY[3]), (1, "refunded", DAY[2]), (2, "placed", DAY[3]), (3, "SHIPPED", DAY[3]),
               (3, None, DAY[4]), (9, "shipped", DAY[3]), (None, "shipped", DAY[3]))
    assert order_updates.apply_order_updates(spark, new, targets.orders, f"{work}/1") == 1
    assert statuses(spark, targets) == {1: "shipped", 2: "placed", 3: "placed"}
    older = feed(spark, (1, "cancelled", DAY[1]), (2, "shipped", DAY[1]), (3, "shipped", DAY[1]), (3, "cancelled", DAY[1]))
    assert order_updates.apply_order_updates(spark, older, targets.orders, f"{work}/2") == 1
    assert statuses(spark, targets) == {1: "shipped", 2: "placed", 3: "cancelled"}
    assert [r.rows_changed for r in spark.read.parquet(f"{work}/2/updates").collect()] == [1]


def test_second_run_changes_nothing(spark, shop):
    work, targets = shop
    new = feed(spark, (1, "shipped", DAY[3]), (1, "shipped", DAY[3]))
    assert order_updates.apply_order_updates(spark, new, targets.orders, f"{work}/1") == 1
    before = targets.orders.latest_changes(spark).collect()
    assert order_updates.apply_order_updates(spark, new, targets.orders, f"{work}/2") == 0
    assert targets.orders.latest_changes(spark).collect() == before


def test_unfinished_change_is_not_seen(spark, shop):
    work, targets = shop
    order_updates.apply_order_updates(spark, feed(spark, (1, "shipped", DAY[3])), targets.orders, f"{work}/1")
    # A run that stopped before Spark marked it as complete.
    stopped = spark.read.parquet(f"{targets.orders.path}_changes").selectExpr(
        "order_id", "named_struct('landed_on', date'2025-01-01', 'step', 4) AS version", "named_struct('status', 'refunded') AS changed")
    marked = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    stopped.write.option(marked, "false").parquet(f"{targets.orders.path}_changes/run=stopped")
    assert statuses(spark, targets)[1] == "shipped"
