"""The best row of each key."""

from ordersmith.operators.dedup import keep_best


def test_best_rows_carry_each_column_once(spark):
    rows = spark.createDataFrame([(1, "b", 5), (1, "a", 7), (2, "c", 1)], "k int, a string, b int")
    best = keep_best(rows, ["k"], ["a"], ["a", "b"], least=True)
    assert sorted(tuple(r) for r in best.select("k", "a", "b").collect()) == [(1, "a", 7), (2, "c", 1)]
    assert "AS p_a" not in best._jdf.queryExecution().toString()
