"""Permanent target tables, their defaults, and what is left alone."""

from ordersmith.plans.catalog import create_table, create_target_tables, filled_columns, insert_with_defaults
from ordersmith.schema import CUSTOMERS, TARGETS
from ordersmith.session import new_work_dir


def new_database(spark, label):
    work = new_work_dir(spark, label)
    name = f"{label}_{work.rsplit('-', 1)[-1]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work}'")
    return name


def test_absent_tables_are_created_and_others_left_alone(spark):
    shop = new_database(spark, "catalog")
    # A table of another shape that holds the name already, made up for the test.
    spark.sql(f"CREATE TABLE {shop}.orders (order_id INT) USING parquet")
    spark.sql(f"INSERT INTO {shop}.orders VALUES (1), (NULL)")
    assert create_target_tables(spark, shop) == {"customers": True, "orders": False, "order_items": True}
    assert create_target_tables(spark, shop) == {"customers": False, "orders": False, "order_items": False}
    later = spark.newSession()
    assert sorted(map(tuple, later.table(f"{shop}.orders").collect()), key=str) == [(1,), (None,)]
    for name in ("customers", "order_items"):
        found = [(f.name, f.dataType) for f in later.table(f"{shop}.{name}").schema]
        assert found == [(f.name, f.dataType) for f in TARGETS[name].schema]
    filled = {(r.table_name, r.column_name): (r.position, r.filled_rows) for r in filled_columns(later, shop).collect()}
    assert filled["orders", "order_id"] == (1, 1) and filled["order_items", "category"] == (6, 0)


def test_table_over_rows_that_lie_there_already(spark):
    shop = new_database(spark, "catalog")
    place = f"{new_work_dir(spark, 'catalog')}/customers"
    spark.createDataFrame([(5, "a@example.com")], "customer_id long, email string").write.parquet(place)
    assert create_table(spark, CUSTOMERS, f"{shop}.customers", place)
    assert [(r.customer_id, r.email) for r in spark.table(f"{shop}.customers").collect()] == [(5, "a@example.com")]


def test_default_keeps_supplied_values(spark):
    table = f"{new_database(spark, 'catalog')}.customers"
    create_table(spark, CUSTOMERS, table)
    # Two customers made up for the test: one sends no flag, one sends false.
    rows = spark.createDataFrame(
        [(1, "a@example.com", "A", "2024-01-01", None), (2, "b@example.com", "B", "2024-01-02", "ZA")],
        "customer_id bigint, email string, full_name string, signup string, country_code string",
    ).selectExpr("customer_id", "email", "full_name", "CAST(signup AS DATE) AS signup_date", "country_code")
    insert_with_defaults(spark, rows.where("customer_id = 1"), table)
    insert_with_defaults(spark, rows.where("customer_id = 2").selectExpr("*", "false AS is_active"), table)
    assert {r.customer_id: r.is_active for r in spark.table(table).collect()} == {1: True, 2: False}
