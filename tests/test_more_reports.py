"""Status history, sales cube, written forms and merged customers."""

import datetime as dt

import pytest
from oracle import assert_same

from ordersmith.plans import formats, history, persons, sales
from ordersmith.session import new_work_dir


@pytest.mark.parametrize("job,sql", [
    (history.order_status_history_job, history.ORDER_STATUS_HISTORY_SQL),
    (sales.sales_cube_report, sales.SALES_CUBE_SQL),
    (formats.feed_forms_report, formats.FEED_FORMS_SQL),
    (persons.merge_duplicate_customers_job, persons.MERGE_DUPLICATE_CUSTOMERS_SQL),
], ids=["history", "cube", "forms", "persons"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, job, sql, scale):
    assert assert_same(job(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", sql) > 0


def optimized_plan(capsys, df):
    df.explain(True)
    return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_cube_keeps_no_row_per_order_and_subtotal(spark, sf001, capsys):
    expands = [line for line in optimized_plan(capsys, sales.sales_cube_report(spark, sf001)).splitlines() if "Expand" in line]
    assert expands and not any("order_id" in line or "customer_id" in line for line in expands)


def test_each_column_is_sorted_apart_for_its_forms(spark, capsys):
    rows = spark.createDataFrame([("x", "y")], "v string, w string").selectExpr("v", "w", "date'2024-05-01' AS landed_on")
    plan = optimized_plan(capsys, formats.column_forms(rows))
    assert plan.count("Aggregate") == 2 and "Generate" not in plan


def test_status_may_return_as_a_new_period(spark):
    day = [dt.date(2024, 5, d) for d in range(1, 6)]
    stored = spark.createDataFrame([(1, "placed"), (2, "placed")], "order_id long, status string")
    # Made-up rows: order 1 goes back and forth, order 3 is new.
    rows = [(1, "placed", day[0]), (1, "shipped", day[1]), (1, "placed", day[1]), (1, "shipped", day[2]), (1, "placed", day[3]), (1, "Shipped", day[4]),
            (3, "refunded", day[1]), (None, "placed", day[1])]
    found = history.order_status_history(stored, spark.createDataFrame(rows, "order_id long, status string, landed_on date"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "placed", None, day[1]), (1, 2, "shipped", day[1], day[3]), (1, 3, "placed", day[3], None), (2, 1, "placed", None, None),
        (3, 1, "refunded", day[1], None)]


def test_form_of_a_text(spark):
    rows = spark.createDataFrame([("Mar 4, 2024",), ("Apr 1, 2023",), ("",), (None,), ("ÀB ç\t",)], "v string").selectExpr("v", "date'2024-05-01' AS landed_on")
    found = {r.form: (r.rows, r.example) for r in formats.column_forms(rows).collect()}
    assert found == {"Aa 9, 9999": (2, "Apr 1, 2023"), "": (1, ""), "ÀA ç\t": (1, "ÀB ç\t")}


def test_long_chain_of_shared_emails_is_one_person(spark):
    # Made up: each of 60 ids shares an email with the next one; id 500 is alone.
    held = [(k, f"e{k + d}") for k in range(100, 160) for d in (0, 1)] + [(500, "other"), (None, "e100"), (501, None)]
    found = persons.linked_ids(spark, spark.createDataFrame(held, "customer_id long, email string"), new_work_dir(spark, "chain")).collect()
    assert sorted(map(tuple, found)) == [(k, 100) for k in range(100, 160)]
