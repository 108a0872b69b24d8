"""A training mix of sources that follows target weights and changes over time.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.staging import carries_other_columns, staged
from ordersmith.llm.text import WORD_PATTERN
from ordersmith.sources.tables import table_path

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# How far each source's weight moves over the training run: at the start it is
# weight * (1 - tilt), at the end weight * (1 + tilt), and in between on a line.
TILTS = (-0.5, 0.0, 0.5)
# Words of the mix, as a share of the words there are, and of a source at most.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# Documents of a source whose sizes are summed up in one task.
ROWS_TOGETHER = 100_000


def _cycled(values: tuple, rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), ((rank - 1) % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds tilt and target to one row (source, source_size, rows) per source.

    Targets share TOTAL_SHARE of all words by weight.  A source can't give more than
    MOST_REPEATS times its size; what it can't take goes to the others by weight.  Taken in
    order of size to weight, the sources that stop at their most come first, and the first
    share that stays below a source's most is the share of all sources from there on.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ranked = ranked.withColumn("weight", _cycled(WEIGHTS, F.col("rank"))).withColumn("tilt", _cycled(TILTS, F.col("rank")))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(MOST_REPEATS)))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * TOTAL_SHARE - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / weights)
    level = level.withColumn("shared", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every))
    target = F.least("most", F.coalesce(F.col("shared") * F.col("weight"), "most"))
    return level.select("source", "source_size", "rows", "tilt", target.alias("target"))


def _taken_at(given: Column, tilt: Column) -> Column:
    """When a source has given the share ``given`` of its target.

    By time t it has given (1 - tilt) * t + tilt * t^2, the integral of its weight.
    """
    root = F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * given)
    return F.coalesce(F.try_divide(tilt - 1 + root, 2 * tilt), given)


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, passes) of each row of ``docs``.

    The documents of a source stand in a fixed random order and are read again from the
    start until the target is met, so the last one read may be taken in part.  ``passes``
    has a struct (words, position) for each pass over the source: how much it takes of the
    document, and when in the training run, from 0 to 1.  The source's weight, integrated
    over time, says how many words it has given by then; solved for time, that places each
    document.

    A null or empty text has size 0 and is taken with 0 words; documents without a source
    form one together, the last.  Repeated rows count each.  An empty table gives none.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("order")), 11) / F.lit(2.0**53)
    rows = staged(docs.select("doc_id", "source", size.alias("size"), place.alias("place")), "document-sizes")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")))
    rows = rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rows = rows.withColumn("part", F.floor(F.col("place") * F.ceil(F.col("rows") / F.lit(ROWS_TOGETHER))))

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("name"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("earlier"))
    in_part = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(in_part), F.lit(0)))
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("at")))

    def one_pass(k: int) -> Column:
        start = F.col("source_size") * k + F.col("earlier") + F.col("within")
        words = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - start))
        given = F.least(F.lit(1.0), F.coalesce(F.try_divide(start, "target"), F.lit(0.0)))
        return F.struct(words.alias("words"), _taken_at(given, F.col("tilt")).alias("position"))

    passes = F.array(*[one_pass(k) for k in range(MOST_REPEATS)])
    return rows.select("doc_id", "size", "source_size", "target", passes.alias("passes"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document in ``folder``, in the order of training."""
    rows = mixed_sizes(spark.read.parquet(table_path(folder, "documents")))
    taken = F.aggregate("passes.words", F.lit(0).cast("long"), lambda total, x: total + x)
    rows = rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("passes")[0]["position"].alias("position"))
    return rows.orderBy("position", "doc_id")


@carries_other_columns
def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as the mix takes them, whole and in the order of training.

    A document comes once for each pass that takes at least half of it, so a source with a
    low weight loses documents and one with a high weight repeats them.
    """
    taken = mixed_sizes(docs).select("doc_id", "size", F.posexplode("passes").alias("pass", "p"))
    taken = taken.filter("2 * p.words >= size and (p.words > 0 or pass = 0)")
    taken = taken.groupBy(F.col("doc_id").alias("_doc_id"), "pass").agg(F.min("p.position").alias("_position")).drop("pass")
    rows = docs.join(taken, docs["doc_id"].eqNullSafe(taken["_doc_id"]))
    return rows.repartitionByRange("_position").sortWithinPartitions("_position").select(*docs.columns)
