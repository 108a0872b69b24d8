"""Keep-best-per-key and copy collapsing, both as aggregations.

Choosing a winner per key with ``max(struct(...))`` is an ordinary aggregate: each task
keeps one running winner per key before the shuffle, so a key holding a third of all
rows costs no more than any other.  A ``row_number`` window would instead send that
whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_best(df: DataFrame, key: Sequence[str], order: Sequence[Column | str], payload: Sequence[str] = (),
              least: bool = False) -> DataFrame:
    """One row per ``key``: the row greatest (or, with ``least``, smallest) by ``order``.

    ``order`` is compared left to right and nulls compare lowest.  ``payload`` columns
    are carried from the winning row; those that ``order`` names are carried only once.
    """
    ranks = {o: f"o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    pick = F.min if least else F.max
    fields = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        fields.append(c.alias(f"o{i}"))
    fields += [F.col(p).alias(f"p_{p}") for p in payload if p not in ranks]
    best = df.groupBy(*key).agg(pick(F.struct(*fields)).alias("_best"))
    return best.select(*key, *[F.col(f"_best.o{i}").alias(f"_order{i}") for i in range(len(order))],
                       *[F.col(f"_best.{ranks.get(p, f'p_{p}')}").alias(p) for p in payload])


def collapse_copies(df: DataFrame, columns: Sequence[str] | None = None, count_name: str = "_copies") -> DataFrame:
    """Distinct rows with the number of input rows each stands for.

    Exact repeats are counted map-side, so a group of copies never lands whole on one
    task.
    """
    cols = list(columns or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def expand_copies(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Inverse of :func:`collapse_copies`: one output row per counted copy.

    Copies are generated in chunks of at most ``chunk`` rows, so no single array grows
    with the size of a group, however many copies it holds.
    """
    n = F.col(count_col).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)).cast("long"))
    return (
        df.where(n > 0)
        .withColumn("_chunk", F.explode(chunks))
        .withColumn("_size", F.least(n - F.col("_chunk") * F.lit(chunk), F.lit(chunk).cast("long")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
        .drop("_chunk", "_size", "_copy")
    )
