"""Top-k by a summed weight in bounded memory, with a checked error bound.

Each task folds its rows into a weighted frequent-items summary of at most ``capacity``
counters (the mergeable summary of Misra and Gries): when a summary grows past its
capacity, the (capacity+1)-th largest counter is subtracted from every counter and the
non-positive ones are dropped.  A key missing from every task's summary therefore has a
positive weight of at most ``W / (capacity + 1)``, where ``W`` is the total positive
weight.

The union of the task summaries (at most ``capacity`` keys per task) is the candidate
set.  One more pass sums the exact values of the candidates only (a semi join against a
bounded key set), and the k largest are returned with those values.  If the bound
``W / (capacity + 1)`` is not below the k-th candidate value, a key outside the
candidates could still belong to the top k, so the capacity grows and the summary is
rebuilt; otherwise the result is exact for the k keys it names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarize(keys: list[str], capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        total = 0.0
        pruned = False
        for pdf in batches:
            if pdf.empty:
                continue
            total += float(pdf["_w"].sum())
            grouped = pdf.groupby(keys, dropna=False, sort=False)["_w"].sum()
            for key, value in grouped.items():
                counters[key] = counters.get(key, 0.0) + float(value)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v - cut > 0}
                pruned = True
        rows = [((k if isinstance(k, tuple) else (k,)) + (v,)) for k, v in counters.items()]
        out = pd.DataFrame(rows, columns=[*keys, "_count"])
        out["_total"] = total
        out["_pruned"] = pruned
        yield out
    return run


def approx_top_k(
    df: DataFrame,
    keys: Sequence[str],
    weight: str,
    k: int,
    sums: dict[str, F.Column],
    capacity: int = 256,
) -> DataFrame:
    """The k keys with the largest sum of ``sums[weight]``, with every sum in ``sums``.

    ``sums`` maps output names to per-row values; ``weight`` names the one to rank by.
    Only positive weights feed the summary; the exact pass sums the values as they are.
    """
    keys = list(keys)
    rows = df.select(*keys, *[c.alias(n) for n, c in sums.items()])
    key_fields = [rows.schema[k] for k in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("_count", T.DoubleType()),
        T.StructField("_total", T.DoubleType()),
        T.StructField("_pruned", T.BooleanType()),
    ])
    positive = rows.select(*keys, F.greatest(F.col(weight).cast("double"), F.lit(0.0)).alias("_w"))
    while True:
        summaries = positive.mapInPandas(_summarize(keys, capacity), out_schema)
        stats = summaries.groupBy(F.spark_partition_id().alias("_p")).agg(
            F.max("_total").alias("_total"), F.max(F.col("_pruned").cast("int")).alias("_pruned")
        )
        candidates = summaries.select(*keys).distinct()
        exact = rows.join(candidates, keys, "left_semi").groupBy(*keys).agg(
            *[F.sum(n).alias(n) for n in sums]
        )
        top = exact.orderBy(F.col(weight).desc(), *[F.col(c).asc() for c in keys]).limit(k).collect()
        totals = stats.agg(F.sum("_total").alias("w"), F.max("_pruned").alias("pruned")).first()
        bound = (totals["w"] or 0.0) / (capacity + 1)
        kth = float(top[-1][weight]) if len(top) == k else None
        if not totals["pruned"] or (kth is not None and bound < kth):
            break
        capacity *= 4
    result_schema = T.StructType(key_fields + [T.StructField(n, T.DoubleType()) for n in sums])
    data = [tuple(r[c] for c in keys) + tuple(float(r[n]) for n in sums) for r in top]
    return df.sparkSession.createDataFrame(data, result_schema)
