"""Rows that are judged again in another batch."""

from datetime import date

from ordersmith.plans.cleaning import judge_order_items, judge_orders
from ordersmith.schema import ORDER_ITEM_ROWS, ORDER_ROWS

DAY = date(2024, 6, 1)


def test_rows_judged_before_keep_their_values(spark):
    # Made-up values that differ from the text show which of the two is used.
    order = spark.createDataFrame([(1, 1, "2024-05-01T10:00:00Z", "placed", "1.00", "EUR", DAY)], ORDER_ROWS)
    order = order.selectExpr("*", "timestamp'2024-05-02 10:00:00' AS ts_utc", "CAST(7 AS DECIMAL(12,2)) AS amount")
    line = spark.createDataFrame([(1, 1, "S", "1", "1.00", "C", DAY)], ORDER_ITEM_ROWS)
    line = line.selectExpr("*", "8 AS qty", "CAST(9 AS DECIMAL(12,2)) AS price")
    judged = judge_orders(order, spark.createDataFrame([(1,)], "customer_id int"))
    assert (judged.first().amount, judged.first().reject_reason) == (7, None)
    judged = judge_order_items(line, spark.createDataFrame([(1,)], "order_id long")).first()
    assert (judged.qty, judged.price, judged.reject_reason) == (8, 9, None)
