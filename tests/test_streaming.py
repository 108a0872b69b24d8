"""Streaming loads whose files arrive in any order, with rows made up for the tests."""

from datetime import date
from decimal import Decimal

from ordersmith.schema import CUSTOMER_ROWS, ORDER_ITEM_ROWS, ORDER_ITEMS, ORDER_ROWS, ORDERS
from ordersmith.session import new_work_dir
from ordersmith.sources.feed_files import list_data_files
from ordersmith.streaming import loads

DAY_1, DAY_2 = date(2024, 3, 1), date(2024, 3, 2)


def order(order_id, customer_id, status, amount, landed_on, ts="2024-02-28T10:00:00Z"):
    return (order_id, customer_id, ts, status, amount, "EUR", landed_on)


def customer(customer_id, landed_on):
    return (customer_id, f"c{customer_id}@example.com", "Name", "2024-01-01", "ZA", "true", landed_on)


def line(order_id, line_no, sku, landed_on):
    return (order_id, line_no, sku, "2", "3.50", "toys", landed_on)


class Streams:
    """The three streams over one work folder; each call of ``run`` restarts them."""

    def __init__(self, spark):
        self.spark, self.work = spark, new_work_dir(spark, "stream-order-test")
        self.orders = spark.createDataFrame([(1, 50, None, "placed", Decimal("1.00"), "EUR")], ORDERS.schema)
        self.customers = spark.createDataFrame([(50,)], "customer_id long")
        self.items = spark.createDataFrame([(1, 1, "old", 1, Decimal("1.00"), "toys")], ORDER_ITEMS.schema)
        self.land("customers", CUSTOMER_ROWS, [])
        self.land("orders", ORDER_ROWS, [])
        self.land("items", ORDER_ITEM_ROWS, [])

    def land(self, feed, schema, rows):
        days = sorted({r[-1] for r in rows}) or [DAY_1]
        for day in days:
            df = self.spark.createDataFrame([r for r in rows if r[-1] == day], schema).drop("landed_on")
            df.coalesce(1).write.mode("append").parquet(f"{self.work}/{feed}/landed_on={day}")

    def run(self, customers=(), orders=(), items=()):
        for feed, schema, rows in (("customers", CUSTOMER_ROWS, customers), ("orders", ORDER_ROWS, orders), ("items", ORDER_ITEM_ROWS, items)):
            if rows:
                self.land(feed, schema, rows)
        spark, work = self.spark, self.work
        loads.start_order_load(spark, f"{work}/orders", f"{work}/customers", self.orders, self.customers, f"{work}/out/orders",
                               f"{work}/checkpoints/orders").awaitTermination()
        loads.start_item_load(spark, f"{work}/items", f"{work}/out/orders", self.items, self.orders, f"{work}/out/items",
                              f"{work}/checkpoints/items").awaitTermination()
        loads.start_daily_metrics(spark, f"{work}/out/orders", f"{work}/out/daily", f"{work}/checkpoints/daily").awaitTermination()

    def found_orders(self):
        rows = loads.loaded_orders(self.spark, self.orders, f"{self.work}/out/orders").collect()
        return sorted((r.order_id, r.customer_id, r.status) for r in rows)

    def found_items(self):
        rows = loads.loaded_items(self.spark, self.items, f"{self.work}/out/items").collect()
        return sorted((r.order_id, r.line_no, r.sku) for r in rows)

    def found_days(self):
        rows = loads.daily_metrics_table(self.spark, f"{self.work}/out/daily").collect()
        return [(r.date.isoformat(), r.orders_count, str(r.total_revenue), str(r.average_order_value)) for r in rows]


def test_results_do_not_depend_on_the_order_of_arrival(spark):
    streams = Streams(spark)
    # A line before its order, an order whose customer is unknown, one without a customer, and a stored key.
    streams.run(
        orders=[order(10, 50, "shipped", "9.00", DAY_1), order(11, 60, "placed", "5.00", DAY_1),
                order(12, None, "placed", "5.00", DAY_1), order(1, 50, "refunded", "7.00", DAY_1)],
        items=[line(11, 1, "b", DAY_2), line(1, 1, "new", DAY_1), line(10, 1, "a", DAY_1)],
    )
    assert streams.found_orders() == [(1, 50, "placed"), (10, 50, "shipped")]
    assert streams.found_items() == [(1, 1, "old"), (10, 1, "a")]
    assert streams.found_days() == [("2024-02-28", 1, "9.00", "9.00")]

    # The rest of the same day wins the tie by its status, and a later row of order 11 is first to have a customer.
    streams.run(
        orders=[order(10, 50, "placed", "4.00", DAY_1, "2024-02-27T10:00:00Z"), order(11, 50, "shipped", "8.00", DAY_2)],
        items=[line(11, 1, "c", DAY_1)],
    )
    assert streams.found_orders() == [(1, 50, "placed"), (10, 50, "placed"), (11, 50, "shipped")]
    assert streams.found_items() == [(1, 1, "old"), (10, 1, "a"), (11, 1, "c")]
    assert streams.found_days() == [("2024-02-27", 1, "4.00", "4.00"), ("2024-02-28", 1, "8.00", "8.00")]

    # The customer of order 11's earliest row arrives last.
    streams.run(customers=[customer(60, DAY_2)])
    assert streams.found_orders() == [(1, 50, "placed"), (10, 50, "placed"), (11, 60, "placed")]
    assert streams.found_days() == [("2024-02-27", 1, "4.00", "4.00"), ("2024-02-28", 1, "5.00", "5.00")]

    streams.run()
    assert len(streams.found_orders()) == 3 and len(streams.found_items()) == 3


def test_rows_that_break_a_rule_are_set_aside_whole_and_once(spark):
    streams = Streams(spark)
    # Broken on purpose: a repeated bad status, a missing customer, an amount that isn't one, and a stored key.
    bad = [order(20, 50, "Placed", "9.00", DAY_1), order(20, 50, "Placed", "9.00", DAY_1), order(21, None, "placed", "x", DAY_1),
           order(1, 50, "placed", "x", DAY_1)]
    lines = [(10, 1, "a", "0", "3.50", "toys", DAY_1), (None, 1, "a", "x", "3.50", "toys", DAY_1), (10, None, "a", "2", "3.50", "toys", DAY_1)]
    streams.run(orders=[*bad, order(22, 70, "placed", "5.00", DAY_1)], items=[*lines, line(99, 1, "waits", DAY_1)])
    streams.run(orders=[order(23, 50, None, "9.00", DAY_2)])

    def found(read, out):
        return [tuple(r) for r in read(spark, f"{streams.work}/out/{out}").orderBy("batch_id", "reject_reason").collect()]

    rejected = found(loads.rejected_orders, "orders")
    reasons = ["invalid_status", "invalid_status", "invalid_value", "unknown_customer", "invalid_status"]
    assert [r[-2] for r in rejected] == reasons
    assert sorted(r[:-2] for r in rejected[:4]) == sorted(bad, key=lambda r: r[0]) and rejected[4][0] == 23
    assert len({r[-1] for r in rejected[:4]}) == 1 and rejected[4][-1] > rejected[0][-1]
    rejected = found(loads.rejected_items, "items")
    assert [(r[:-2], r[-2]) for r in rejected] == [(lines[2], "invalid_value"), (lines[0], "non_positive_value"), (lines[1], "unknown_order")]


def test_a_micro_batch_writes_no_more_files_than_tasks_run_at_once(spark):
    streams = Streams(spark)
    # Made-up orders, dealt out to many more tasks than run at once.
    rows = spark.range(200).selectExpr("id as order_id", "50L as customer_id").repartition(40)
    loads._write_batch(rows, f"{streams.work}/out/many", 0)
    assert len(list_data_files(spark, f"{streams.work}/out/many")) <= spark.sparkContext.defaultParallelism
    assert loads._batches(spark, f"{streams.work}/out/many", rows.schema).count() == 200
