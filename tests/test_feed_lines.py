"""Broken JSON lines, and what became of each order of the feed."""

import json

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from ordersmith.functions.json_lines import is_json_object, is_plain_json_object
from ordersmith.plans import feeds, trace
from ordersmith.sources.tables import read_table

# Lines made up for the test, several of them broken on purpose.
SOUND = ['{"a":1}', ' \t{"a": {"b": [1, "x}"]}}  ', '{}', '{"a":NaN,"b":-Infinity}', '{"a":1,"a":2}', '{"a":' + "9" * 5000 + "}",
         '{"a":"\\u00e9 \\" ]"}', '{"a":1e400}', "{\n}"]
BROKEN = ['{"a":1', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},"x"]', "{'a':1}", '{"a":1,}', '{"a":"x\ty"}', "[1]", "[{}]", "7",
          "export failed", '{"a" 1}', "{a:1}", '{"a":01}', '{"a":"\\x"}', "null", '"{}"', '{"a":1}\x00', "[" * 20000]
BLANK = [None, "", "  \t ", "　\n"]


def test_exactly_one_object_a_line(spark):
    rows = [(k, line) for k, line in enumerate([*SOUND, *BROKEN, *BLANK])]
    lines = spark.createDataFrame(rows, "line_id long, line string").repartition(3)
    assert sorted(r.line_id for r in feeds.malformed_lines(lines).collect()) == list(range(len(SOUND), len(SOUND) + len(BROKEN)))
    judged = lines.select("line_id", is_json_object("line").alias("full"), is_plain_json_object("line").alias("plain")).collect()
    assert all(r.full for r in judged if r.plain)
    assert sum(r.plain for r in judged) >= 5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_malformed_order_lines(spark, data_dir, scale):
    def sound(line):
        try:
            return isinstance(json.loads(line.strip()), dict)
        except ValueError:
            return False

    table = read_table(spark, f"{data_dir}/{scale}", "order_json_lines").collect()
    expected = [tuple(r) for r in table if r.line is not None and r.line.strip() and not sound(r.line)]
    found = feeds.malformed_order_lines(spark, f"{data_dir}/{scale}")
    assert found.columns == ["line_id", "landed_on", "source_file", "line"]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trace_matches_reference_and_adds_up(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    traced = trace.trace_feed_orders_job(spark, folder).cache()
    assert_same(traced, folder, trace.TRACE_FEED_ORDERS_SQL)
    sent = read_table(spark, folder, "order_rows").where("order_id is not null").count()
    assert traced.agg(F.sum("rows_sent")).first()[0] == sent


def test_first_outcome_that_applies(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "order_id long")
    traced = trace.trace_orders(ids(1, 1, 2, 3, 4, None), ids(1, 2, 2, 9, None), ids(1, 8), ids(2), ids(1, 2, 3, 3), ids(2, 8))
    assert sorted(map(tuple, traced.collect())) == [
        (1, 2, "already_stored", 1, 0), (2, 1, "written", 2, 1), (3, 1, "refused", 0, 0), (4, 1, "rejected", 0, 0)]
