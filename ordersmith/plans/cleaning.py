"""Judge the three feeds against the targets' rules and derive the clean batch.

Cleaning *tags* rather than filters.  Each judged table keeps the feed's columns as
sent, the typed values, ``reject_reason`` (the first rule the row fails), ``_copies``
(how many identical input rows the row stands for) and ``_kept`` (how many of those
copies are kept).  Clean rows, quarantined rows and the audit counts are all read from
the same judged table, so they always add up to the input.

Rules, in the order they are applied (the first failure names the rejection):

* customers: ``invalid_email``, ``invalid_value``, ``duplicate_email``
* orders: ``invalid_status``, ``unknown_customer``, ``invalid_value``
* order lines: ``non_positive_value``, ``unknown_order``, ``invalid_value``

Parents are the kept rows of the same batch: an order needs a kept customer and a line
needs a kept order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import (
    cast_money,
    coerce_is_active,
    is_valid_email,
    normalize_country_code,
    normalize_email,
    parse_order_ts_utc,
    parse_signup_date,
    parse_whole_number,
)
from ordersmith.operators.dedup import collapse_copies, expand_copies
from ordersmith.operators.joins import flag_parent, parent_keys
from ordersmith.schema import ALLOWED_STATUSES, CUSTOMER_ROWS, ORDER_ITEM_ROWS, ORDER_ROWS
from ordersmith.session import new_work_dir
from ordersmith.sources.tables import ReplacedTable, read_table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

REASONS = {
    "customer_rows": ("invalid_email", "invalid_value", "duplicate_email"),
    "order_rows": ("invalid_status", "unknown_customer", "invalid_value"),
    "order_item_rows": ("non_positive_value", "unknown_order", "invalid_value"),
}

# Columns of the feeds as sent, in table order.
FEED_COLUMNS = {
    "customer_rows": CUSTOMER_ROWS.names,
    "order_rows": ORDER_ROWS.names,
    "order_item_rows": ORDER_ITEM_ROWS.names,
}


def _fits_int(c: Column) -> Column:
    return c.between(INT_MIN, INT_MAX)


# ---------------------------------------------------------------------------
# Customers


def customer_values(rows: DataFrame) -> DataFrame:
    """Add the typed customer values next to the feed's text."""
    return rows.withColumns({
        "email_norm": normalize_email("email"),
        "signup_parsed": parse_signup_date("signup_date"),
        "country_norm": normalize_country_code("country_code"),
        "active_flag": coerce_is_active("is_active"),
    })


def customer_survivor_order(prefix: str = "") -> list[Column]:
    """How the survivor among rows sharing an email is chosen, strongest first.

    Latest signup date (an unreadable date loses), then the highest customer_id, then
    the greatest landing day, full name, country code and active-flag text by code
    point, nulls lowest.  The raw email and signup text only separate rows that would
    otherwise tie, so exactly one distinct row wins.
    """
    names = ["signup_parsed", "customer_id", "landed_on", "full_name", "country_code",
             "is_active", "email", "signup_date"]
    return [F.col(prefix + n).alias(n) for n in names]


def judge_customers(rows: DataFrame, batch: tuple[str, ...] = ()) -> DataFrame:
    """Judge the customers feed (see the module docstring).

    ``batch`` names columns that split the rows into separate batches judged in the same
    pass (for example ``("landed_on",)`` to judge every landing day on its own); by
    default all rows are one batch.
    """
    distinct = collapse_copies(rows.select(*FEED_COLUMNS["customer_rows"]))
    typed = customer_values(distinct)
    cid = F.col("customer_id")
    first_rule = (
        F.when(~is_valid_email(F.col("email_norm")), F.lit("invalid_email"))
        .when(
            cid.isNull() | ~_fits_int(cid)
            | F.col("full_name").isNull()
            | F.col("signup_parsed").isNull()
            | F.coalesce(F.length("country_norm") > 2, F.lit(False)),
            F.lit("invalid_value"),
        )
    )
    typed = typed.withColumn("_rule", first_rule)
    winners = (
        typed.where(F.col("_rule").isNull())
        .groupBy(*batch, "email_norm")
        .agg(F.max(F.struct(*customer_survivor_order())).alias("_winner"))
    )
    judged = typed.join(winners, [*batch, "email_norm"], "left")
    is_winner = F.col("_rule").isNull() & F.struct(*customer_survivor_order()).eqNullSafe(F.col("_winner"))
    return judged.select(
        *FEED_COLUMNS["customer_rows"], "email_norm", "signup_parsed", "country_norm", "active_flag",
        F.coalesce(F.col("_rule"), F.lit("duplicate_email")).alias("reject_reason"),
        F.col("_copies"),
        F.when(is_winner, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_kept"),
    )


def kept_customers(judged: DataFrame, batch: tuple[str, ...] = ()) -> DataFrame:
    """The clean customers batch: one row per normalised email."""
    return judged.where(F.col("_kept") > 0).select(
        *batch,
        F.col("customer_id").cast("int").alias("customer_id"),
        F.col("email_norm").alias("email"),
        "full_name",
        F.col("signup_parsed").alias("signup_date"),
        F.col("country_norm").alias("country_code"),
        F.col("active_flag").alias("is_active"),
    )


# ---------------------------------------------------------------------------
# Orders


def order_values(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "ts_utc": parse_order_ts_utc("order_ts"),
        "amount": cast_money("total_amount"),
    })


def order_reject_reason(orphan: Column) -> Column:
    """The first rule that an order breaks, or null; ``orphan`` tells whether its customer is missing."""
    return (
        F.when(~F.coalesce(F.col("status").isin(*ALLOWED_STATUSES), F.lit(False)), F.lit("invalid_status"))
        .when(orphan, F.lit("unknown_customer"))
        .when(
            F.col("order_id").isNull() | F.col("ts_utc").isNull() | F.col("amount").isNull()
            | ~F.coalesce(F.length("currency") == 3, F.lit(False)),
            F.lit("invalid_value"),
        )
    )


def _with_values(rows: DataFrame, table: str, names: tuple[str, ...]) -> DataFrame:
    """The feed's columns, and the values read from them if the rows were judged before."""
    return rows.select(*FEED_COLUMNS[table], *[n for n in names if n in rows.columns])


def judge_orders(rows: DataFrame, customers_kept: DataFrame, batch: tuple[str, ...] = ()) -> DataFrame:
    """Judge the orders feed against the kept customers of the same batch.

    Values are read after the join, so only the feed's own columns are shuffled.  Rows that
    were judged before, in another batch, keep the values read then.
    """
    keys = (
        customers_kept.select(*batch, F.col("customer_id").cast("long"))
        .where(F.col("customer_id").isNotNull()).distinct()
    )
    rows = _with_values(rows, "order_rows", ("ts_utc", "amount"))
    flagged = flag_parent(rows, keys, [*batch, "customer_id"], "_has_parent")
    flagged = flagged if "amount" in rows.columns else order_values(flagged)
    reason = order_reject_reason(F.col("customer_id").isNull() | ~F.col("_has_parent"))
    return flagged.select(
        *FEED_COLUMNS["order_rows"], "ts_utc", "amount",
        reason.alias("reject_reason"),
        F.lit(1).cast("long").alias("_copies"),
    ).withColumn("_kept", F.when(F.col("reject_reason").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"))


def kept_orders(judged: DataFrame, batch: tuple[str, ...] = ()) -> DataFrame:
    """The clean orders batch: one row per kept input row, repeats included."""
    return judged.where(F.col("_kept") > 0).select(
        *batch,
        "order_id",
        F.col("customer_id").cast("int").alias("customer_id"),
        F.col("ts_utc").alias("order_ts"),
        "status",
        F.col("amount").alias("total_amount"),
        "currency",
    )


# ---------------------------------------------------------------------------
# Order lines


def item_values(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "qty": parse_whole_number("quantity"),
        "price": cast_money("unit_price"),
    })


def item_reject_reason(orphan: Column) -> Column:
    """The first rule that an order line breaks, or null; ``orphan`` tells whether its order is missing."""
    return (
        F.when(F.coalesce(F.col("qty") <= 0, F.lit(False)) | F.coalesce(F.col("price") <= 0, F.lit(False)), F.lit("non_positive_value"))
        .when(orphan, F.lit("unknown_order"))
        .when(
            F.col("line_no").isNull() | F.col("sku").isNull() | F.col("category").isNull()
            | F.col("qty").isNull() | F.col("price").isNull(),
            F.lit("invalid_value"),
        )
    )


def judge_order_items(rows: DataFrame, orders_kept: DataFrame, batch: tuple[str, ...] = ()) -> DataFrame:
    """Judge the order-lines feed against the kept orders of the same batch.

    Values are read after the join, as for orders.
    """
    keys = orders_kept.select(*batch, "order_id").where(F.col("order_id").isNotNull()).distinct()
    rows = _with_values(rows, "order_item_rows", ("qty", "price"))
    flagged = flag_parent(rows, keys, [*batch, "order_id"], "_has_parent")
    flagged = flagged if "price" in rows.columns else item_values(flagged)
    reason = item_reject_reason(F.col("order_id").isNull() | ~F.col("_has_parent"))
    return flagged.select(
        *FEED_COLUMNS["order_item_rows"], "qty", "price",
        reason.alias("reject_reason"),
        F.lit(1).cast("long").alias("_copies"),
    ).withColumn("_kept", F.when(F.col("reject_reason").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"))


def kept_order_items(judged: DataFrame, batch: tuple[str, ...] = ()) -> DataFrame:
    """The clean order-lines batch: one row per kept input row, repeats included."""
    return judged.where(F.col("_kept") > 0).select(
        *batch,
        "order_id", "line_no", "sku",
        F.col("qty").alias("quantity"),
        F.col("price").alias("unit_price"),
        "category",
    )


# ---------------------------------------------------------------------------
# The batch as a whole


def stage_judged(table: str, judged: DataFrame, folder: str) -> DataFrame:
    """Write a judged table once, so that its clean rows, rejects and counts agree."""
    path = f"{folder.rstrip('/')}/judged/{table}"
    judged.write.mode("overwrite").parquet(path)
    return judged_rows(judged.sparkSession, folder, table)


def judged_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A judged table that :func:`stage_judged` wrote below ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/judged/{table}")


class JudgedBatch:
    """The three judged feeds of one batch, each computed once."""

    def __init__(self, customer_rows: DataFrame, order_rows: DataFrame, order_item_rows: DataFrame,
                 order_parents: DataFrame | None = None, stage_dir: str | None = None,
                 batch: tuple[str, ...] = ()):
        """Judge the batch; with ``stage_dir``, write each judged table once as it is made.

        Staging computes each judged table a single time (the orders are judged against
        the written customers, the lines against the written orders) and cuts the lineage
        a lost executor would otherwise replay.
        """
        self._stage_dir = stage_dir
        self.batch = tuple(batch)
        b = self.batch
        self.customers = self._keep("customer_rows", judge_customers(customer_rows, b))
        self.orders = self._keep("order_rows", judge_orders(order_rows, kept_customers(self.customers, b), b))
        parents = order_parents if order_parents is not None else kept_orders(self.orders, b)
        self.order_items = self._keep("order_item_rows", judge_order_items(order_item_rows, parents, b))

    def _keep(self, table: str, judged: DataFrame) -> DataFrame:
        return judged if self._stage_dir is None else stage_judged(table, judged, self._stage_dir)

    @classmethod
    def from_folder(cls, spark, folder: str, stage_dir: str | None = None) -> "JudgedBatch":
        feeds = (read_table(spark, folder, t) for t in ("customer_rows", "order_rows", "order_item_rows"))
        return cls(*feeds, stage_dir=stage_dir)

    def judged(self) -> dict[str, DataFrame]:
        return {"customer_rows": self.customers, "order_rows": self.orders, "order_item_rows": self.order_items}

    def kept(self) -> dict[str, DataFrame]:
        b = self.batch
        return {
            "customer_rows": kept_customers(self.customers, b),
            "order_rows": kept_orders(self.orders, b),
            "order_item_rows": kept_order_items(self.order_items, b),
        }


def rejected_rows(judged: DataFrame) -> DataFrame:
    """Every rejected input row, whole, with its reason; repeats give repeated rows."""
    rejected = judged.withColumn("_rejected", F.col("_copies") - F.col("_kept")).where(F.col("_rejected") > 0)
    return expand_copies(rejected, "_rejected").drop("_rejected", "_copies", "_kept")


def quarantine_projection(table_name: str, rejects: DataFrame) -> DataFrame:
    """The ids of rejected rows as sent; an id the table lacks is null."""
    cols = set(rejects.columns)

    def pick(name: str, dtype: str) -> Column:
        return (F.col(name) if name in cols else F.lit(None)).cast(dtype).alias(name)

    return rejects.select(
        F.lit(table_name).alias("table_name"),
        "reject_reason",
        "landed_on",
        pick("customer_id", "bigint"),
        pick("order_id", "bigint"),
        pick("line_no", "int"),
    )


def outcome_counts(table_name: str, judged: DataFrame) -> DataFrame:
    """Rows read, kept and rejected per reason, every outcome present (zero if none)."""
    rejected = F.col("_copies") - F.col("_kept")
    aggs = [F.sum("_copies").alias("read"), F.sum("_kept").alias("kept")]
    aggs += [F.sum(F.when(F.col("reject_reason") == r, rejected).otherwise(0)).alias(r) for r in REASONS[table_name]]
    totals = judged.agg(*aggs)
    outcomes = ["read", "kept", *REASONS[table_name]]
    stacked = totals.unpivot([], outcomes, "outcome", "rows")
    return stacked.select(
        F.lit(table_name).alias("table_name"), "outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def rejects_by_day(table_name: str, judged: DataFrame) -> DataFrame:
    """Rejected rows per landing day and reason, with their share of the day's rows."""
    rejected = F.col("_copies") - F.col("_kept")
    per_reason = (
        judged.where(rejected > 0)
        .groupBy("landed_on", "reject_reason")
        .agg(F.sum(rejected).alias("rejected"))
    )
    per_day = judged.groupBy("landed_on").agg(F.sum("_copies").alias("_day_rows"))
    return per_reason.join(per_day, "landed_on").select(
        "landed_on",
        F.lit(table_name).alias("table_name"),
        "reject_reason",
        F.col("rejected").cast("long").alias("rejected"),
        (F.col("rejected") / F.col("_day_rows")).cast("double").alias("share"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def clean_customers_job(spark, folder: str) -> DataFrame:
    """The clean customers; rejected rows go to the quarantine in the run's work folder."""
    work = new_work_dir(spark, "clean-customers")
    judged = stage_judged("customer_rows", judge_customers(read_table(spark, folder, "customer_rows")), work)
    quarantine_rejects("customer_rows", judged, f"{work}/rejects")
    return kept_customers(judged)


def clean_orders_job(spark, folder: str) -> DataFrame:
    """The clean orders; rejected rows go to the quarantine in the run's work folder."""
    work = new_work_dir(spark, "clean-orders")
    customers = kept_customers(judge_customers(read_table(spark, folder, "customer_rows")))
    judged = stage_judged("order_rows", judge_orders(read_table(spark, folder, "order_rows"), customers), work)
    quarantine_rejects("order_rows", judged, f"{work}/rejects")
    return kept_orders(judged)


def clean_order_items_job(spark, folder: str) -> DataFrame:
    """The clean order lines; rejected rows go to the quarantine in the run's work folder."""
    work = new_work_dir(spark, "clean-items")
    batch = JudgedBatch.from_folder(spark, folder)
    judged = stage_judged("order_item_rows", batch.order_items, work)
    quarantine_rejects("order_item_rows", judged, f"{work}/rejects")
    return kept_order_items(judged)


def row_count_audit(batch: JudgedBatch) -> DataFrame:
    """Rows read, kept and rejected per reason of all three feeds."""
    parts = [outcome_counts(t, j) for t, j in batch.judged().items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def row_count_audit_job(spark, folder: str) -> DataFrame:
    return row_count_audit(JudgedBatch.from_folder(spark, folder, stage_dir=new_work_dir(spark, "audit")))


def reject_counts_by_day_job(spark, folder: str) -> DataFrame:
    judged = JudgedBatch.from_folder(spark, folder, stage_dir=new_work_dir(spark, "rejects-by-day")).judged()
    parts = [rejects_by_day(t, j) for t, j in judged.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_rejects(table: str, judged: DataFrame, folder: str) -> ReplacedTable:
    """Keep a feed's rejected rows, whole and with their reason, below ``folder``."""
    quarantine = ReplacedTable(f"{folder.rstrip('/')}/{table}")
    quarantine.replace(rejected_rows(judged).select(*FEED_COLUMNS[table], "reject_reason"))
    return quarantine


def write_quarantine(batch: JudgedBatch, folder: str) -> dict[str, ReplacedTable]:
    """Keep the rejected rows of all three feeds."""
    return {table: quarantine_rejects(table, judged, folder) for table, judged in batch.judged().items()}


def quarantine_rejects_job(spark, folder: str) -> DataFrame:
    """Write the quarantine tables to a fresh work folder and return their ids."""
    work = new_work_dir(spark, "quarantine")
    tables = write_quarantine(JudgedBatch.from_folder(spark, folder, stage_dir=work), f"{work}/quarantine")
    parts = [quarantine_projection(name, table.read(spark)) for name, table in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over tables of the same names)


def _judged_sql() -> str:
    from ordersmith.plans.sql_expressions import (
        active_flag_sql,
        country_code_sql,
        money_sql,
        order_ts_sql,
        signup_date_sql,
        valid_email_sql,
        whole_number_sql,
    )
    from ordersmith.plans.sql_expressions import NORMALIZED_EMAIL_SQL_EXPR

    return f"""
c0 AS (
  SELECT *, {NORMALIZED_EMAIL_SQL_EXPR} AS e, {signup_date_sql('signup_date')} AS sd,
         {country_code_sql('country_code')} AS cc,
         {active_flag_sql('is_active')} AS act
  FROM customer_rows
),
c1 AS (
  SELECT *, CASE WHEN NOT {valid_email_sql('e')} THEN 'invalid_email'
                 WHEN customer_id IS NULL OR customer_id NOT BETWEEN -2147483648 AND 2147483647
                      OR full_name IS NULL OR sd IS NULL OR coalesce(length(cc) > 2, false) THEN 'invalid_value'
            END AS rule
  FROM c0
),
jc AS (
  SELECT *, CASE WHEN rule IS NOT NULL THEN rule WHEN rn = 1 THEN NULL ELSE 'duplicate_email' END AS reject_reason
  FROM (SELECT *, row_number() OVER (
          PARTITION BY rule IS NULL, e
          ORDER BY sd DESC NULLS LAST, customer_id DESC NULLS LAST, landed_on DESC NULLS LAST,
                   full_name DESC NULLS LAST, country_code DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM c1)
),
kc AS (SELECT DISTINCT customer_id FROM jc WHERE reject_reason IS NULL),
o0 AS (SELECT *, {order_ts_sql('order_ts')} AS ts, {money_sql('total_amount')} AS amt FROM order_rows),
jo AS (
  SELECT *, CASE WHEN status IS NULL OR status NOT IN ('placed', 'shipped', 'cancelled', 'refunded') THEN 'invalid_status'
                 WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM kc) THEN 'unknown_customer'
                 WHEN order_id IS NULL OR ts IS NULL OR amt IS NULL OR currency IS NULL OR length(currency) <> 3
                   THEN 'invalid_value'
            END AS reject_reason
  FROM o0
),
ko AS (SELECT DISTINCT order_id FROM jo WHERE reject_reason IS NULL),
i0 AS (SELECT *, {whole_number_sql('quantity')} AS qty, {money_sql('unit_price')} AS price FROM order_item_rows),
ji AS (
  SELECT *, CASE WHEN coalesce(qty <= 0, false) OR coalesce(price <= 0, false) THEN 'non_positive_value'
                 WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM ko) THEN 'unknown_order'
                 WHEN line_no IS NULL OR sku IS NULL OR category IS NULL OR qty IS NULL OR price IS NULL
                   THEN 'invalid_value'
            END AS reject_reason
  FROM i0
)
"""


JUDGED_FEEDS_SQL = _judged_sql()

CLEAN_CUSTOMERS_SQL = f"""
WITH {JUDGED_FEEDS_SQL}
SELECT CAST(customer_id AS INTEGER) AS customer_id, e AS email, full_name, sd AS signup_date, cc AS country_code,
       act AS is_active
FROM jc WHERE reject_reason IS NULL
"""

CLEAN_ORDERS_SQL = f"""
WITH {JUDGED_FEEDS_SQL}
SELECT order_id, CAST(customer_id AS INTEGER) AS customer_id, ts AS order_ts, status, amt AS total_amount, currency
FROM jo WHERE reject_reason IS NULL
"""

CLEAN_ORDER_ITEMS_SQL = f"""
WITH {JUDGED_FEEDS_SQL}
SELECT order_id, line_no, sku, qty AS quantity, price AS unit_price, category FROM ji WHERE reject_reason IS NULL
"""

QUARANTINE_REJECTS_SQL = f"""
WITH {JUDGED_FEEDS_SQL}
SELECT 'customer_rows' AS table_name, reject_reason, landed_on, customer_id, CAST(NULL AS BIGINT) AS order_id,
       CAST(NULL AS INTEGER) AS line_no FROM jc WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'order_rows', reject_reason, landed_on, customer_id, order_id, CAST(NULL AS INTEGER)
FROM jo WHERE reject_reason IS NOT NULL
UNION ALL
SELECT 'order_item_rows', reject_reason, landed_on, CAST(NULL AS BIGINT), order_id, line_no
FROM ji WHERE reject_reason IS NOT NULL
"""

_OUTCOMES_SQL = """
SELECT '{table}' AS table_name, o.outcome, CAST(coalesce(n, 0) AS BIGINT) AS rows
FROM (VALUES {values}) o(outcome)
LEFT JOIN (
  SELECT 'read' AS outcome, count(*) AS n FROM {judged}
  UNION ALL SELECT 'kept', count(*) FROM {judged} WHERE reject_reason IS NULL
  UNION ALL SELECT reject_reason, count(*) FROM {judged} WHERE reject_reason IS NOT NULL GROUP BY reject_reason
) c ON c.outcome = o.outcome
"""


def _outcomes_sql(table: str, judged: str) -> str:
    values = ", ".join(f"('{o}')" for o in ("read", "kept", *REASONS[table]))
    return _OUTCOMES_SQL.format(table=table, values=values, judged=judged)


ROW_COUNT_AUDIT_SQL = f"""
WITH {JUDGED_FEEDS_SQL}
{_outcomes_sql('customer_rows', 'jc')}
UNION ALL {_outcomes_sql('order_rows', 'jo')}
UNION ALL {_outcomes_sql('order_item_rows', 'ji')}
"""


def _by_day_sql(table: str, judged: str) -> str:
    return f"""
SELECT r.landed_on, '{table}' AS table_name, r.reject_reason, CAST(r.n AS BIGINT) AS rejected,
       CAST(r.n AS DOUBLE) / d.n AS share
FROM (SELECT landed_on, reject_reason, count(*) AS n FROM {judged} WHERE reject_reason IS NOT NULL
      GROUP BY landed_on, reject_reason) r
JOIN (SELECT landed_on, count(*) AS n FROM {judged} GROUP BY landed_on) d ON r.landed_on = d.landed_on
"""


REJECT_COUNTS_BY_DAY_SQL = f"""
WITH {JUDGED_FEEDS_SQL}
{_by_day_sql('customer_rows', 'jc')}
UNION ALL {_by_day_sql('order_rows', 'jo')}
UNION ALL {_by_day_sql('order_item_rows', 'ji')}
"""
