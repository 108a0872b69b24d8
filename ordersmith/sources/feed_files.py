"""Readers for the daily feed folders: headered CSV and JSON Lines.

Feeds land as one folder per day, ``landed_on=yyyy-MM-dd``, each holding one or more
files.  CSV columns bind by *header name*, not position, so files may order their
columns differently or carry extra ones.  The readers keep text exactly as sent: no
trimming, no null tokens beyond the empty field, and a JSON number read into a text
column keeps its spelling.

Header binding works in two steps.  A Spark job finds the first line of every file, files
are grouped by header, and each group is read by Spark's CSV reader with a schema named
after that header.  The groups are then unioned by column name.
"""

from __future__ import annotations

import csv
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_FOLDER = re.compile(r"landed_on=(\d{4}-\d{2}-\d{2})")

# Reader options: quoted fields may span lines, a doubled quote escapes a quote, white
# space is kept, and only an empty field reads as null.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_data_files(spark: SparkSession, root: str) -> list[str]:
    """Every data file below ``root`` (hidden and marker files such as _SUCCESS skipped)."""
    fs, hpath = _fs_and_path(spark, root)
    found = fs.listFiles(hpath, True)
    files = []
    while found.hasNext():
        status = found.next()
        p = status.getPath()
        name = p.getName()
        if name.startswith(("_", ".")):
            continue
        if any(part.startswith(("_", ".")) for part in p.toUri().getPath().split("/")[:-1] if part):
            continue
        files.append(p.toString())
    return sorted(files)


def read_headers(spark: SparkSession, root: str) -> dict[str, tuple[str, ...]]:
    """The header columns of each CSV file below ``root``.  An empty file has none and is left out.

    The places of the first lines are found before their text is fetched, because an
    aggregate over text would sort all lines of all files.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    lines = lines.select("value", F.monotonically_increasing_id().alias("at"), "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.where("file_block_start = 0")
    first = lines.groupBy("file_path").agg(F.min("at").alias("at"))
    found = lines.join(F.broadcast(first), ["file_path", "at"]).select("file_path", "value").collect()
    return {r["file_path"]: tuple(next(csv.reader(io.StringIO(r["value"].lstrip("\ufeff"))), [])) for r in found}


def landing_day(path: F.Column | str = "_file") -> F.Column:
    """The landing day named by the ``landed_on=yyyy-MM-dd`` folder of a file."""
    c = F.col(path) if isinstance(path, str) else path
    return F.to_date(F.regexp_extract(c, LANDING_FOLDER.pattern, 1), "yyyy-MM-dd")


def landing_folder_of(path: str) -> str:
    m = LANDING_FOLDER.search(path)
    return m.group(1) if m else ""


def read_csv_feed(spark: SparkSession, root: str, schema: T.StructType,
                  headers: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Read a daily-folder CSV feed into ``schema`` (which ends with ``landed_on``).

    Columns bind by header name and unknown columns are dropped; a column the header
    lacks reads as null.  Non-text target columns are cast from the text (``try_cast``,
    so an unreadable id is null rather than an error).
    """
    headers = headers if headers is not None else read_headers(spark, root)
    wanted = [f for f in schema.fields if f.name != "landed_on"]
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, cols in headers.items():
        groups.setdefault(cols, []).append(path)
    parts = []
    for cols, paths in sorted(groups.items()):
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
        raw = spark.read.options(**CSV_OPTIONS).schema(text_schema).csv(paths)
        raw = raw.withColumn("_file", F.col("_metadata.file_path"))
        out = []
        for f in wanted:
            c = F.col(f"`{f.name}`") if f.name in cols else F.lit(None).cast("string")
            out.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name))
        parts.append(raw.select(*out, landing_day().alias("landed_on")))
    if not parts:
        return spark.createDataFrame([], schema)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def check_csv_headers(spark: SparkSession, root: str, required: list[str]) -> tuple[DataFrame, dict[str, tuple[str, ...]]]:
    """Judge every landing folder's headers against the required columns.

    Returns the report (``landed_on``, ``missing_columns``, ``extra_columns``,
    ``accepted``), and the headers of the files in accepted folders.
    """
    headers = read_headers(spark, root)
    per_folder: dict[str, dict[str, set]] = {}
    for path, cols in headers.items():
        day = landing_folder_of(path)
        entry = per_folder.setdefault(day, {"missing": set(), "extra": set()})
        entry["missing"] |= set(required) - set(cols)
        entry["extra"] |= set(cols) - set(required)
    rows = [
        (day, ",".join(sorted(e["missing"])), ",".join(sorted(e["extra"])), not e["missing"])
        for day, e in sorted(per_folder.items())
    ]
    report = spark.createDataFrame(rows, "day string, missing_columns string, extra_columns string, accepted boolean")
    report = report.select(F.to_date("day").alias("landed_on"), "missing_columns", "extra_columns", "accepted")
    accepted_days = {r[0] for r in rows if r[3]}
    return report, {path: header for path, header in headers.items() if landing_folder_of(path) in accepted_days}


def read_jsonl_feed(spark: SparkSession, root: str, schema: T.StructType, stage_path: str) -> tuple[DataFrame, DataFrame]:
    """Read a daily-folder JSON Lines feed; return (rows, malformed lines).

    Blank and white-space-only lines are skipped.  A line that is not a JSON object of
    the expected shape never yields a row: it goes to the second frame with its landing
    day and its text.  The parsed lines are staged once as Parquet at ``stage_path``, so
    both outputs come from one parse of the text.
    """
    fields = [f for f in schema.fields if f.name != "landed_on"]
    read_schema = T.StructType(fields + [T.StructField("_corrupt", T.StringType())])
    parsed = (
        spark.read.schema(read_schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .option("recursiveFileLookup", "true")
        .json(root)
        .withColumn("landed_on", landing_day(F.col("_metadata.file_path")))
    )
    parsed.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    rows = staged.where(F.col("_corrupt").isNull()).select(*[f.name for f in fields], "landed_on")
    malformed = staged.where(F.col("_corrupt").isNotNull()).select("landed_on", F.col("_corrupt").alias("line"))
    return rows, malformed
