"""Sales by month, country and category, with every subtotal."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import line_revenue, utc_day
from ordersmith.sources.tables import read_table

LEVELS = ("month", "country_code", "category")


CELL = (*LEVELS, "currency")


def _subtotals() -> list[tuple[str, ...]]:
    """The levels that each kind of subtotal adds up; the first adds up none."""
    return [over for n in range(len(LEVELS) + 1) for over in combinations(LEVELS, n)]


def _counted_in(sold: DataFrame, key: str, name: str) -> DataFrame:
    """How many different values of ``key`` each cell of the cube has, subtotals included.

    A key's own cells are few.  They are collected first, and each key then adds one to
    every cell and subtotal that it is in, so that no task keeps a row per key and subtotal.
    """
    def in_subtotal(over: tuple[str, ...]) -> Callable[[Column], Column]:
        return lambda cell: F.struct(
            *[(F.lit(None) if c in over else cell[c]).cast(sold.schema[c].dataType).alias(c) for c in CELL],
            F.lit(",".join(over)).alias("totals_over"))

    own = sold.groupBy(key).agg(F.collect_set(F.struct(*CELL)).alias("cells"))
    cells = F.flatten(F.array(*[F.array_distinct(F.transform("cells", in_subtotal(over))) for over in _subtotals()]))
    return own.select(F.inline(cells)).groupBy(*CELL, "totals_over").agg(F.count("*").alias(name))


def sales_cube(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue per month, country, category and currency.

    In a subtotal the columns that it adds up are null, and ``totals_over`` names them.
    Currencies are never added together.  Lines without a stored order or customer don't
    count.  Each order's lines of a category are added up first, so subtotals are made from
    fewer rows.
    """
    per_order = lines.groupBy("order_id", "category").agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    dated = orders.select("order_id", "customer_id", "currency", F.trunc(utc_day("order_ts"), "month").alias("month"))
    sold = per_order.join(dated, "order_id").join(customers.select("customer_id", "country_code"), "customer_id")
    sets = [[*[c for c in LEVELS if c not in over], "currency"] for over in _subtotals()]
    totals_over = F.concat_ws(",", *[F.when(F.grouping(c) == 1, F.lit(c)) for c in LEVELS])
    amounts = sold.groupingSets(sets, *CELL).agg(
        totals_over.alias("totals_over"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
    )
    found = [_counted_in(sold, "order_id", "orders"), _counted_in(sold, "customer_id", "customers"), amounts]
    cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).groupBy(*CELL, "totals_over").agg(
        F.max("orders").alias("orders"),
        F.max("customers").alias("customers"),
        F.max("units").cast("long").alias("units"),
        F.max("revenue").cast("decimal(38,2)").alias("revenue"),
    )
    return cube.select(*CELL, "totals_over", "orders", "customers", "units", "revenue")


def sales_cube_report(spark: SparkSession, folder: str) -> DataFrame:
    return sales_cube(*[read_table(spark, folder, t) for t in ("customer_store", "order_store", "order_item_store")])


SALES_CUBE_SQL = """
SELECT month, country_code, category, currency,
       concat_ws(',', CASE WHEN grouping(month) = 1 THEN 'month' END, CASE WHEN grouping(country_code) = 1 THEN 'country_code' END,
                 CASE WHEN grouping(category) = 1 THEN 'category' END) AS totals_over,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT i.*, o.customer_id, o.currency, c.country_code, CAST(date_trunc('month', o.order_ts) AS DATE) AS month
      FROM order_item_store i JOIN order_store o USING (order_id) JOIN customer_store c USING (customer_id))
GROUP BY currency, CUBE (month, country_code, category)
"""
