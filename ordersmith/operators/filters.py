"""Row filters expressed as predicates that Spark pushes toward the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_values(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``allowed``; null never passes."""
    return df.where(F.coalesce(F.col(column).isin(*allowed), F.lit(False)))


def keep_true(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true; null counts as false."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def drop_non_positive(df: DataFrame, *values: Column) -> DataFrame:
    """Drop rows where any of ``values`` is zero or negative; a null value drops nothing."""
    bad = F.lit(False)
    for v in values:
        bad = bad | F.coalesce(v <= 0, F.lit(False))
    return df.where(~bad)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly ``columns``, in that order; anything else is dropped."""
    return df.select(*columns)
