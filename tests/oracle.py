"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "customer_store", "order_store", "order_item_store", "customer_rows", "order_rows", "order_item_rows",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def canon_rows(rows) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as a multiset unless ``ordered``)."""
    names, expected = duck_rows(folder, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if ordered:
        g = [tuple(canon(v) for v in r) for r in got]
        e = [tuple(canon(v) for v in r) for r in expected]
        assert g == e, _diff(Counter(g), Counter(e))
    else:
        g, e = canon_rows(got), canon_rows(expected)
        assert g == e, _diff(g, e)
    return len(got)


def _diff(got: Counter, expected: Counter) -> str:
    extra = list((got - expected).items())[:5]
    missing = list((expected - got).items())[:5]
    return f"only in Spark: {extra}\nonly in reference: {missing}"
