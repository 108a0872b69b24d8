"""Ranks over many equal values."""

from pyspark.sql import functions as F

from ordersmith.operators.ranking import rank_desc


def test_equal_values_share_a_rank(spark):
    # 5000 rows of value 7 between 100 higher and 10 lower ones.
    rows = spark.range(5110).select(
        "id", F.when(F.col("id") < 100, 1000 - F.col("id")).when(F.col("id") < 5100, 7).otherwise(5110 - F.col("id") - 20).alias("m")
    )
    found = {r.id: r["rank"] for r in rank_desc(rows, "m", "rank").collect()}
    assert len(found) == 5110
    assert [found[i] for i in range(100)] == list(range(1, 101))
    assert {found[i] for i in range(100, 5100)} == {101}
    assert [found[i] for i in range(5100, 5110)] == list(range(5101, 5111))


def test_no_rows_and_one_value(spark):
    assert rank_desc(spark.range(0), "id", "rank").count() == 0
    assert [r["rank"] for r in rank_desc(spark.range(3).selectExpr("id", "1 AS m"), "m", "rank").collect()] == [1, 1, 1]
