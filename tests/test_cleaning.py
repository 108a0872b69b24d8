from ordersmith.plans.cleaning import judge_order_items
from ordersmith.schema import ORDER_ITEM_ROWS


def test_lines_are_joined_before_their_values_are_read(spark, capsys):
    rows, orders = spark.createDataFrame([], ORDER_ITEM_ROWS), spark.range(1).withColumnRenamed("id", "order_id")
    judge_order_items(rows, orders).explain(True)
    plan = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    assert " AS price#" in plan.split("Join")[0] and " AS price#" not in plan.split("Join")[1]
