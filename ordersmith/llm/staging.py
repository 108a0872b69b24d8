"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``, or the warehouse where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/llm/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then agree on its rows, don't compute them again, and find them when an
    executor is lost.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carries_other_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage over documents carry columns of any name along.

    Columns that documents don't have by themselves get names with a space while the stage
    runs, which none of its own columns has.
    """

    @wraps(stage)
    def carrying(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = {c: f"other {k}" for k, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        return stage(spark, docs.withColumnsRenamed(others), folder).withColumnsRenamed({new: c for c, new in others.items()})

    return carrying
