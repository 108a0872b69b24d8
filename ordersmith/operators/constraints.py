"""Table constraints as queries that return what violates them.

Parquet tables accept nulls into required columns and have no key or check
constraints, so each rule of the targets is checked by a query before a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.operators.dedup import collapse_copies


def count_per_column(df: DataFrame, table_name: str, flags: dict[str, Column], value_name: str) -> DataFrame:
    """One pass over ``df`` counting rows where each flag holds; one row per flag.

    Output: ``table_name``, ``column_name``, ``value_name`` (a count, zero if none).
    """
    totals = df.agg(*[F.count_if(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()])
    stacked = totals.unpivot([], list(flags), "column_name", value_name)
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name", F.col(value_name).cast("long").alias(value_name)
    )


def missing_value_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Null (or, for text, empty or white-space-only) values per required column."""
    from ordersmith.functions import is_blank

    types = dict(df.dtypes)
    flags = {
        c: (is_blank(c) if types[c] == "string" else F.col(c).isNull())
        for c in columns
    }
    return count_per_column(df, table_name, flags, "missing_rows")


def repeated_keys(df: DataFrame, key: Sequence[str], key_text: Column) -> DataFrame:
    """Key values held by more than one row, ignoring rows with a null key part.

    Output: ``key_value`` (``key_text``), ``rows`` and ``distinct_rows`` (how many
    different rows, all columns compared, hold the key).  Exact copies are counted
    map-side first, so a key repeated a million times is still one row per task.
    """
    present = df
    for k in key:
        present = present.where(F.col(k).isNotNull())
    distinct = collapse_copies(present)
    per_key = distinct.groupBy(*key).agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).where(F.col("rows") > 1)
    return per_key.select(key_text.alias("key_value"), "rows", "distinct_rows")


def breaking_rows(df: DataFrame, table_name: str, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking each rule; a rule evaluating to null passes, as a check would."""
    totals = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])
    stacked = totals.unpivot([], list(rules), "rule", "breaking_rows")
    return stacked.select(F.lit(table_name).alias("table_name"), "rule", F.col("breaking_rows").cast("long"))
