"""Insert-only appends to a relational table over JDBC.

The keys the database already holds are read back (in parallel when a numeric key range
is given), new rows are found by an anti join, and only those are appended, in batches
of ``batch_size`` rows per statement.  Rows a load refuses must be removed before this
step; a rerun with the same batch sends nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def read_keys(spark, url: str, table: str, key: Sequence[str], properties: dict,
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              partitions: int = 8) -> DataFrame:
    query = f"(SELECT {', '.join(key)} FROM {table}) stored_keys"
    if partition_column and bounds:
        return spark.read.jdbc(url, query, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, query, properties=properties)


def append_new_rows(batch: DataFrame, url: str, table: str, key: Sequence[str], properties: dict,
                    batch_size: int = 10_000, **key_read) -> DataFrame:
    """Append the rows of ``batch`` whose key the table lacks; returns the rows sent."""
    stored = read_keys(batch.sparkSession, url, table, key, properties, **key_read)
    new = batch.join(stored, list(key), "left_anti").select(*batch.columns)
    new.write.jdbc(url, table, mode="append", properties={**properties, "batchsize": str(batch_size)})
    return new
