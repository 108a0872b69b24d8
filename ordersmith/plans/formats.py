"""The written forms in which the feeds' text columns arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordersmith.schema import FEEDS
from ordersmith.sources.tables import read_table


def column_forms(rows: DataFrame) -> DataFrame:
    """One row per text column and form of its values, with an example and the days it came on.

    A form has a 9 for each digit, and one A or a for each run of capital or small letters
    from A to Z.  Null has no form; empty text has one.
    """
    return reduce(DataFrame.unionByName, [_forms_of(rows, f.name) for f in rows.schema.fields if isinstance(f.dataType, StringType)])


def _forms_of(rows: DataFrame, column: str) -> DataFrame:
    """The forms of one column.

    The smallest text per form is found by sorting, so each column has tasks of its own,
    which sort no other column's values.
    """
    values = rows.select("landed_on", F.col(column).alias("value")).where("value is not null")
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]", "9"), "[A-Z]+", "A"), "[a-z]+", "a")
    return values.groupBy(form.alias("form")).agg(
        F.count("*").alias("rows"), F.min("value").alias("example"),
        F.min("landed_on").alias("first_landed_on"), F.max("landed_on").alias("last_landed_on"),
    ).select(F.lit(column).alias("column_name"), "*")


def feed_forms_report(spark: SparkSession, folder: str) -> DataFrame:
    """The forms of all text columns of the three feeds in ``folder``."""
    parts = [column_forms(read_table(spark, folder, t)).select(F.lit(t).alias("table_name"), "*") for t in FEEDS]
    return reduce(DataFrame.unionByName, parts)


FEED_FORMS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{f.name}' AS column_name,
       regexp_replace(regexp_replace(regexp_replace({f.name}, '[0-9]', '9', 'g'), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g') AS form,
       count(*) AS rows, min({f.name}) AS example, min(landed_on) AS first_landed_on, max(landed_on) AS last_landed_on
FROM {table} WHERE {f.name} IS NOT NULL GROUP BY form"""
    for table, schema in FEEDS.items() for f in schema.fields if isinstance(f.dataType, StringType)
)
