"""The targets as permanent tables of the catalog, which later sessions find by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.schema import TARGETS, TableSpec

CREATED_BY = "ordersmith.created_by"


def create_table(spark: SparkSession, spec: TableSpec, name: str, location: str | None = None) -> bool:
    """Create the catalog table ``name`` for a target, unless the name is taken; True if this call did.

    The table has the target's columns, types and defaults.  What already has the name
    stays as it is, whatever its columns.  Of several sessions that try at once, one
    creates the table: its mark in the table's properties tells which.  With ``location``,
    rows that lie there already belong to the table.
    """
    columns = []
    for f in spec.schema.fields:
        default = spec.defaults.get(f.name)
        columns.append(f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {str(default).lower()}" if default is not None else ""))
    if spark.catalog.tableExists(name):
        return False
    mark, where = uuid.uuid4().hex, f"LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet {where} TBLPROPERTIES ('{CREATED_BY}' = '{mark}')")
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return properties.get(CREATED_BY) == mark


def create_target_tables(spark: SparkSession, database: str) -> dict[str, bool]:
    """Make sure that ``database`` has the tables customers, orders and order_items.

    Returns for each whether this call created it.  The tables last as long as the
    session's catalog: with a metastore, until somebody drops them.
    """
    return {name: create_table(spark, spec, f"{database}.{name}") for name, spec in TARGETS.items()}


def insert_with_defaults(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Insert ``df`` by column name; columns it lacks take the table's defaults."""
    present = [c for c in spark.table(table).columns if c in df.columns]
    view = f"_incoming_{table.replace('.', '_')}"
    df.select(*present).createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} ({', '.join(present)}) SELECT {', '.join(present)} FROM {view}")
    spark.catalog.dropTempView(view)


def filled_columns(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, position, column_name, filled_rows): the non-null values in each column of the target tables."""
    parts = []
    for name in TARGETS:
        table = spark.table(f"{database}.{name}")
        counts = table.agg(*[F.count(c).alias(c) for c in table.columns])
        columns = [F.struct(F.lit(k).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("filled_rows"))
                   for k, c in enumerate(table.columns, 1)]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
