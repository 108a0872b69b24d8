"""Ranks and ranked top-k without funnelling every row through one task.

``rank() OVER (ORDER BY m DESC)`` with no partition sends the whole input to a single
task.  Two distributed forms replace it:

* :func:`top_k_ranked` cuts first (a distributed ``TakeOrderedAndProject``) and ranks
  only the ``k`` survivors.  The ranks are exact, because every row that outranks a
  top-k row is itself in the top k.
* :func:`rank_desc` ranks the distinct values of the measure, in value ranges, and joins
  the ranks back.  However many rows share a value, it is ranked once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.session import new_work_dir


def top_k_ranked(df: DataFrame, measure: str, k: int, tie_break: Sequence[str], rank_name: str) -> DataFrame:
    """The ``k`` rows with the highest ``measure`` and their rank among all rows.

    A tie at the cut goes to the smallest ``tie_break`` values.  Ranks: 1 plus the number
    of rows with a strictly higher measure; ties share a rank and leave a gap.
    """
    ordering = [F.col(measure).desc()] + [F.col(c).asc() for c in tie_break]
    top = df.orderBy(*ordering).limit(k)
    ranked = top.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(measure).desc())))
    return ranked.orderBy(*ordering)


def rank_desc(df: DataFrame, measure: str, rank_name: str, buckets: int | None = None) -> DataFrame:
    """Add ``rank_name``: 1 plus the number of rows with a strictly higher ``measure``.

    The measure must not be null.  ``df`` is computed once, into the shared work folder.
    Its distinct values are cut into ranges at approximate quantiles.  A value's rank is 1
    plus the rows of higher values in its range and those of all higher ranges, which is
    exact whatever the quantiles are.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "ranking")
    df.write.parquet(path)
    rows = spark.read.schema(df.schema).parquet(path)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = rows.groupBy(measure).agg(F.count("*").alias("_rows")).withColumn("_value", F.col(measure).cast("double"))
    bounds = sorted(set(values.approxQuantile("_value", [i / n for i in range(1, n)], 0.001))) if n > 1 else []
    above = F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b > F.col("_value"))
    values = values.withColumn("_range", F.size(above) if bounds else F.lit(0))

    # One row per value range: a proven size bound, so one task can add them up and every task can have them.
    totals = values.groupBy("_range").agg(F.sum("_rows").alias("_total"))
    higher = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(higher), F.lit(0)).alias("_offset"))
    higher = Window.partitionBy("_range").orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_rows").over(higher), F.lit(0))
    ranks = values.withColumn("_within", within).join(F.broadcast(offsets), "_range")
    ranks = ranks.select(measure, (F.col("_within") + F.col("_offset") + 1).cast("int").alias(rank_name))
    return rows.join(ranks, measure)
