"""Parent-key operators: keep, flag or find rows by whether their parent exists.

All of them are equi-joins against the *distinct, non-null* parent keys, so a child row
is never multiplied by a parent sent more than once.  No side is forced to broadcast:
Spark broadcasts the key set only when its measured size is under the broadcast
threshold (adaptive execution re-checks this with run-time sizes) and otherwise
shuffles both sides, splitting skewed child partitions such as a hot customer's orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parent_keys(parents: DataFrame, key: str, as_name: str | None = None) -> DataFrame:
    """Distinct non-null values of ``key``; aggregated map-side before any shuffle."""
    name = as_name or key
    return parents.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()


def asked_for(stored: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """The keys of ``stored`` that ``rows`` hold too.

    Where ``rows`` are few, Spark sends their keys to the scan of ``stored``, which is then
    not shuffled.
    """
    return stored.select(*key).join(rows.select(*key).distinct(), key, "left_semi")


def keep_with_parent(child: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` equals some parent's key (a semi join); null never matches."""
    keys = parent_keys(parents, parent_key or key, key)
    return child.join(keys, on=key, how="left_semi").select(*child.columns)


def missing_parent(child: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` is null or matches no parent (an anti join)."""
    keys = parent_keys(parents, parent_key or key, key)
    return child.join(keys, on=key, how="left_anti").select(*child.columns)


def flag_parent(child: DataFrame, keys: DataFrame, key: str | list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: true when the child's ``key`` is among ``keys``.

    ``keys`` must already be distinct and non-null (see :func:`parent_keys`), so the
    left join keeps exactly one output row per child row.  ``key`` may name several
    columns (a batch column and the parent key).
    """
    cols = [key] if isinstance(key, str) else list(key)
    marked = keys.select(*cols, F.lit(True).alias(flag))
    joined = child.join(marked, on=cols, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return joined.select(*child.columns, flag)
