"""Insert-only loads of a cleaned batch into the customer, order and item targets.

A load never updates a stored row.  For each target:

1. The batch is reduced to distinct rows (exact repeats count once).
2. Rows whose key is already stored are skipped.
3. A new key is a violation if the batch holds it in differing rows, if its parent is
   not a valid parent (stored, or written by the parent's load in the same run), or,
   for customers, if its email already belongs to a stored customer.
4. The tagged new rows are *staged*: written once to the run's work folder.  The append
   to the target and the quarantine of violations both read the staged table, so they
   agree with each other even though the target changes underneath.

A rerun of the same batch finds every key stored and writes nothing, which also makes a
stopped load complete on rerun.  Loads are meant for one writer per target at a time.
"""

from __future__ import annotations

from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions import normalize_email
from ordersmith.operators.dedup import collapse_copies
from ordersmith.operators.joins import asked_for, flag_parent
from ordersmith.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, STORE_TABLE, TableSpec
from ordersmith.sources.tables import ReplacedTable, Target, TargetLock, few_rows, table_path

# Why a new row is refused by a load.
CONFLICTING_ROWS = "conflicting_rows"
MISSING_PARENT = "missing_parent"
EMAIL_TAKEN = "email_taken"


class BatchRejected(RuntimeError):
    """Raised when an all-or-nothing load finds violations; nothing was written."""

    def __init__(self, message: str, report: DataFrame | None = None, violations: dict | None = None):
        super().__init__(message)
        self.report = report
        self.violations = violations or {}


@dataclass
class Targets:
    """The three insert-only targets of one deployment (or one test run)."""

    customers: Target
    orders: Target
    order_items: Target

    @classmethod
    def at(cls, root: str, snapshots_folder: str | None = None) -> "Targets":
        """Targets below ``root``; optionally over the store tables in ``snapshots_folder``."""
        def one(spec: TableSpec) -> Target:
            snaps = (table_path(snapshots_folder, STORE_TABLE[spec.name]),) if snapshots_folder else ()
            return Target(f"{root.rstrip('/')}/{spec.name}", spec.schema, snaps, spec.key)

        return cls(one(CUSTOMERS), one(ORDERS), one(ORDER_ITEMS))

    def by_name(self) -> dict[str, Target]:
        return {"customers": self.customers, "orders": self.orders, "order_items": self.order_items}


@dataclass
class LoadResult:
    table: str
    written: int
    violations: int
    staged_path: str
    rows_before: int | None = None
    rows_after: int | None = None
    extra: dict = field(default_factory=dict)


def _conform(batch: DataFrame, spec: TableSpec) -> DataFrame:
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def tag_new_rows(
    spark: SparkSession,
    batch: DataFrame,
    spec: TableSpec,
    target: Target,
    parents: DataFrame | None = None,
    stored_emails: DataFrame | None = None,
) -> DataFrame:
    """Distinct new rows of ``batch`` with ``load_issue`` (null when the row may be written).

    ``parents`` holds the valid parent keys (column ``spec.parent_key``);
    ``stored_emails`` the normalised emails of stored customers (column ``email``).  Each
    is first narrowed to what the batch asks for, so a small batch never shuffles all that
    is stored.
    """
    rows = collapse_copies(_conform(batch, spec)).drop("_copies")
    key = list(spec.key)
    new = rows.join(asked_for(target.inserted(spark), rows, key), key, "left_anti").dropna(subset=key)
    tagged = new.withColumn("_variants", F.count("*").over(Window.partitionBy(*key)))
    issue = F.when(F.col("_variants") > 1, F.lit(CONFLICTING_ROWS))
    if parents is not None:
        fk = spec.parent_key
        tagged = flag_parent(tagged, asked_for(parents, rows, [fk]).distinct(), fk, "_has_parent")
        issue = issue.when(~F.col("_has_parent"), F.lit(MISSING_PARENT))
    if stored_emails is not None:
        taken = asked_for(stored_emails, rows, ["email"]).distinct().withColumn("_taken", F.lit(True))
        tagged = tagged.join(taken, "email", "left").withColumn("_taken", F.coalesce(F.col("_taken"), F.lit(False)))
        issue = issue.when(F.col("_taken"), F.lit(EMAIL_TAKEN))
    return tagged.select(*spec.columns, issue.alias("load_issue"))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it read back: a stable snapshot."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_counted(df: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Stage the tagged rows, then count writable and refused rows from the staged copy."""
    staged = stage(df, path)
    counts = staged.agg(
        F.count_if(F.col("load_issue").isNull()).alias("ok"),
        F.count_if(F.col("load_issue").isNotNull()).alias("bad"),
    ).first()
    return staged, int(counts["ok"] or 0), int(counts["bad"] or 0)


def load_table(
    spark: SparkSession,
    batch: DataFrame,
    spec: TableSpec,
    target: Target,
    work_dir: str,
    parents: DataFrame | None = None,
    check_emails: bool = False,
    write: bool = True,
    lock: bool = True,
    checked: tuple[int, int] | None = None,
) -> tuple[LoadResult, DataFrame]:
    """Stage, then append the batch's writable new rows; return the result and the staged rows.

    With ``lock``, the target's lock is held from reading its keys until the append is
    committed, so concurrent runs on the same target serialise their inserts.  A ``checked``
    batch is staged already, with its ``load_issue``, and has that many writable and refused rows.
    """
    path = f"{work_dir.rstrip('/')}/staged/{spec.name}"
    with TargetLock(spark, target.path) if lock and write else nullcontext() as held:
        if checked:
            staged, (ok, bad) = batch, checked
        else:
            stored_emails = None
            if check_emails:
                stored_emails = target.read(spark).select(normalize_email("email").alias("email"))
            tagged = tag_new_rows(spark, batch, spec, target, parents, stored_emails)
            staged, ok, bad = stage_counted(tagged, path)
        if write and ok:
            if held:
                held.check()
            target.append(staged.where(F.col("load_issue").isNull()))
    if write:
        record_load(spark, work_dir, spec.name, ok, bad)
    return LoadResult(spec.name, ok if write else 0, bad, path), staged


def record_load(spark: SparkSession, work_dir: str, table: str, written: int, refused: int, failure: str | None = None) -> None:
    """Keep what a load did with the run: rows written and refused, or why it failed."""
    row = few_rows(spark, [(table, written, refused, failure)], "table_name string, written long, refused long, failure string")
    row.write.mode("append").parquet(f"{work_dir.rstrip('/')}/loads")


def quarantine_load_violations(staged: DataFrame, path: str) -> None:
    """Keep the rows a load refused, whole, with the reason; they replace those of an earlier try."""
    ReplacedTable(path).replace(staged.where(F.col("load_issue").isNotNull()))


def written_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("load_issue").isNull()).drop("load_issue")


def load_batch(
    spark: SparkSession,
    kept: dict[str, DataFrame],
    targets: Targets,
    work_dir: str,
    quarantine: bool = True,
) -> dict[str, tuple[LoadResult, DataFrame]]:
    """Load customers, then orders, then items; each refusing only its violating rows.

    Valid parents for orders are the customer target after the customer load, and for
    items the order target after the order load.  Refused rows stay in the staged
    tables with their ``load_issue``; with ``quarantine`` they are also appended to the
    run's quarantine folders.
    """
    out = {}
    out["customers"] = load_table(
        spark, kept["customer_rows"], CUSTOMERS, targets.customers, work_dir, check_emails=True
    )
    out["orders"] = load_table(
        spark, kept["order_rows"], ORDERS, targets.orders, work_dir,
        parents=targets.customers.inserted(spark).select("customer_id"),
    )
    out["order_items"] = load_table(
        spark, kept["order_item_rows"], ORDER_ITEMS, targets.order_items, work_dir,
        parents=targets.orders.inserted(spark).select("order_id"),
    )
    if quarantine:
        for name, (result, staged) in out.items():
            if result.violations:
                quarantine_load_violations(staged, f"{work_dir.rstrip('/')}/quarantine/{name}")
    return out


def load_checked_batch(spark: SparkSession, staged: dict[str, DataFrame], counts: dict[str, tuple[int, int]], targets: Targets,
                       work_dir: str) -> dict[str, int]:
    """Load staged rows that are checked already, parents first; returns the rows written.  The caller holds the locks."""
    return {
        spec.name: load_table(spark, staged[spec.name], spec, targets.by_name()[spec.name], work_dir, lock=False,
                              checked=counts[spec.name])[0].written
        for spec in (CUSTOMERS, ORDERS, ORDER_ITEMS)
    }


def load_batch_all_or_nothing(
    spark: SparkSession, kept: dict[str, DataFrame], targets: Targets, work_dir: str
) -> list[LoadResult]:
    """Load the batch as one unit, holding the locks of all targets from validation to the last append."""
    with ExitStack() as stack:
        locks = [stack.enter_context(TargetLock(spark, t.path)) for t in targets.by_name().values()]
        return _validate_and_load(spark, kept, targets, work_dir, locks)


def _validate_and_load(
    spark: SparkSession, kept: dict[str, DataFrame], targets: Targets, work_dir: str, locks: list[TargetLock]
) -> list[LoadResult]:
    """Validate all three batches first; write parents first only if nothing is refused.

    Orders are validated against the stored customers plus the customers this batch
    would write, and items likewise, so the check needs no write.  With any violation
    nothing is written and :class:`BatchRejected` names the refused rows per table.
    """
    before = {name: t.read(spark).count() for name, t in targets.by_name().items()}
    cust, cust_staged = load_table(
        spark, kept["customer_rows"], CUSTOMERS, targets.customers, work_dir, check_emails=True, write=False
    )
    cust_parents = targets.customers.read(spark).select("customer_id").unionByName(
        written_rows(cust_staged).select("customer_id")
    )
    orders, orders_staged = load_table(
        spark, kept["order_rows"], ORDERS, targets.orders, work_dir, parents=cust_parents, write=False
    )
    order_parents = targets.orders.read(spark).select("order_id").unionByName(
        written_rows(orders_staged).select("order_id")
    )
    items, items_staged = load_table(
        spark, kept["order_item_rows"], ORDER_ITEMS, targets.order_items, work_dir, parents=order_parents, write=False
    )
    staged = {"customers": cust_staged, "orders": orders_staged, "order_items": items_staged}
    results = {"customers": cust, "orders": orders, "order_items": items}
    refused = {name: r.violations for name, r in results.items() if r.violations}
    if refused:
        for r in results.values():
            r.rows_before = r.rows_after = before[r.table]
        raise BatchRejected(
            "batch refused, no target changed: "
            + ", ".join(f"{n}: {c} row(s) refused" for n, c in refused.items()),
            violations={n: staged[n].where(F.col("load_issue").isNotNull()) for n in refused},
            report=None,
        )
    for lock in locks:
        lock.check()
    for name in ("customers", "orders", "order_items"):
        rows = written_rows(staged[name])
        target = targets.by_name()[name]
        if results[name].violations == 0:
            target.append(rows)
        results[name].written = rows.count()
        results[name].rows_before = before[name]
        results[name].rows_after = before[name] + results[name].written
        record_load(spark, work_dir, name, results[name].written, 0)
    return list(results.values())


# ---------------------------------------------------------------------------
# Jobs over a folder of tables: the targets start as the store tables of the folder
# and live in a fresh work folder below the session's checkpoint root.


def _prepare(spark: SparkSession, folder: str, label: str, feeds: dict[str, DataFrame] | None = None):
    from ordersmith.plans.cleaning import JudgedBatch
    from ordersmith.session import new_work_dir
    from ordersmith.sources.tables import read_table

    work = new_work_dir(spark, label)
    targets = Targets.at(f"{work}/targets", snapshots_folder=folder)
    if feeds is None:
        feeds = {t: read_table(spark, folder, t) for t in ("customer_rows", "order_rows", "order_item_rows")}
    batch = JudgedBatch(feeds["customer_rows"], feeds["order_rows"], feeds["order_item_rows"], stage_dir=work)
    return work, targets, batch


def load_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    work, targets, batch = _prepare(spark, folder, "load-customers")
    _, staged = load_table(spark, batch.kept()["customer_rows"], CUSTOMERS, targets.customers, work, check_emails=True)
    quarantine_load_violations(staged, f"{work}/quarantine/customers")
    return targets.customers.read(spark)


def load_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    work, targets, batch = _prepare(spark, folder, "load-orders")
    kept = batch.kept()
    load_table(spark, kept["customer_rows"], CUSTOMERS, targets.customers, work, check_emails=True)
    _, staged = load_table(
        spark, kept["order_rows"], ORDERS, targets.orders, work, parents=targets.customers.inserted(spark).select("customer_id")
    )
    quarantine_load_violations(staged, f"{work}/quarantine/orders")
    return targets.orders.read(spark)


def load_order_items_job(spark: SparkSession, folder: str) -> DataFrame:
    work, targets, batch = _prepare(spark, folder, "load-order-items")
    load_batch(spark, batch.kept(), targets, work)
    return targets.order_items.read(spark)


def _report(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A run's summary: a few counts gathered by the jobs above."""
    return spark.createDataFrame(rows, ddl)


def load_all_or_nothing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned feeds as one unit; report per target whether anything changed."""
    work, targets, batch = _prepare(spark, folder, "load-all-or-nothing")
    try:
        results = load_batch_all_or_nothing(spark, batch.kept(), targets, work)
        outcome = "loaded"
    except BatchRejected as refused:
        for name, rows in refused.violations.items():
            rows.write.mode("overwrite").parquet(f"{work}/quarantine/{name}")
        results = [LoadResult(n, 0, 0, "", rows_before=c, rows_after=c)
                   for n, c in ((n, t.read(spark).count()) for n, t in targets.by_name().items())]
        for name, rows in refused.violations.items():
            record_load(spark, work, name, 0, rows.count(), str(refused))
        outcome = "unchanged"
    rows = [(r.table, r.rows_before, r.rows_after, outcome) for r in results]
    return _report(spark, rows, "table_name string, rows_before bigint, rows_after bigint, outcome string")


def reload_noop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same loads twice; the second run must add nothing."""
    work, targets, batch = _prepare(spark, folder, "reload")
    kept = batch.kept()
    first = load_batch(spark, kept, targets, f"{work}/run1")
    after_first = {n: t.read(spark).count() for n, t in targets.by_name().items()}
    second = load_batch(spark, kept, targets, f"{work}/run2")
    after_second = {n: t.read(spark).count() for n, t in targets.by_name().items()}
    rows = [
        (n, first[n][0].written, second[n][0].written, after_first[n], after_second[n])
        for n in ("customers", "orders", "order_items")
    ]
    return _report(
        spark, rows,
        "table_name string, written_first bigint, written_second bigint, rows_after_first bigint, rows_after_second bigint",
    )


def resume_item_load(spark: SparkSession, item_rows: DataFrame, stored_orders: DataFrame, target: Target,
                     work_dir: str) -> tuple[LoadResult, DataFrame]:
    """Finish an item load that stopped part way: stored orders are the valid parents."""
    from ordersmith.plans.cleaning import judge_order_items, kept_order_items

    kept = kept_order_items(judge_order_items(item_rows, stored_orders.select("order_id")))
    result, staged = load_table(spark, kept, ORDER_ITEMS, target, work_dir)
    quarantine_load_violations(staged, f"{work_dir.rstrip('/')}/quarantine/order_items")
    return result, written_rows(staged)


def resume_interrupted_load_job(spark: SparkSession, folder: str) -> DataFrame:
    from ordersmith.session import new_work_dir
    from ordersmith.sources.tables import read_table

    work = new_work_dir(spark, "resume-items")
    target = Targets.at(f"{work}/targets", snapshots_folder=folder).order_items
    _, written = resume_item_load(
        spark, read_table(spark, folder, "order_item_rows"), read_table(spark, folder, "order_store"), target, work
    )
    return written


# ---------------------------------------------------------------------------
# Reference statements (DuckDB SQL over tables of the same names)


def _load_chain_sql() -> str:
    from ordersmith.plans.cleaning import JUDGED_FEEDS_SQL
    from ordersmith.plans.sql_expressions import NORMALIZED_EMAIL_SQL_EXPR

    return f"""
{JUDGED_FEEDS_SQL},
bc AS (SELECT DISTINCT CAST(customer_id AS BIGINT) AS customer_id, e AS email, full_name, sd AS signup_date,
              cc AS country_code, act AS is_active FROM jc WHERE reject_reason IS NULL),
nc AS (SELECT * FROM bc WHERE customer_id NOT IN (SELECT customer_id FROM customer_store)),
wc AS (SELECT * FROM nc
       WHERE customer_id NOT IN (SELECT customer_id FROM nc GROUP BY customer_id HAVING count(*) > 1)
         AND email NOT IN (SELECT {NORMALIZED_EMAIL_SQL_EXPR} FROM customer_store)),
tc AS (SELECT * FROM customer_store UNION ALL SELECT * FROM wc),
bo AS (SELECT DISTINCT order_id, customer_id, ts AS order_ts, status, amt AS total_amount, currency
       FROM jo WHERE reject_reason IS NULL),
no AS (SELECT * FROM bo WHERE order_id NOT IN (SELECT order_id FROM order_store)),
wo AS (SELECT * FROM no
       WHERE order_id NOT IN (SELECT order_id FROM no GROUP BY order_id HAVING count(*) > 1)
         AND customer_id IN (SELECT customer_id FROM tc)),
tor AS (SELECT * FROM order_store UNION ALL SELECT * FROM wo),
bi AS (SELECT DISTINCT order_id, line_no, sku, qty AS quantity, price AS unit_price, category
       FROM ji WHERE reject_reason IS NULL),
ni AS (SELECT * FROM bi b WHERE NOT EXISTS
         (SELECT 1 FROM order_item_store s WHERE s.order_id = b.order_id AND s.line_no = b.line_no)),
wi AS (SELECT * FROM ni n
       WHERE (SELECT count(*) FROM ni m WHERE m.order_id = n.order_id AND m.line_no = n.line_no) = 1
         AND order_id IN (SELECT order_id FROM tor)),
ti AS (SELECT * FROM order_item_store UNION ALL SELECT * FROM wi)
"""


LOAD_CHAIN_SQL = _load_chain_sql()

LOAD_CUSTOMERS_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM tc"
LOAD_ORDERS_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM tor"
LOAD_ORDER_ITEMS_SQL = f"WITH {LOAD_CHAIN_SQL} SELECT * FROM ti"

RELOAD_NOOP_SQL = f"""
WITH {LOAD_CHAIN_SQL}
SELECT 'customers' AS table_name, (SELECT count(*) FROM wc) AS written_first, CAST(0 AS BIGINT) AS written_second,
       (SELECT count(*) FROM tc) AS rows_after_first, (SELECT count(*) FROM tc) AS rows_after_second
UNION ALL SELECT 'orders', (SELECT count(*) FROM wo), 0, (SELECT count(*) FROM tor), (SELECT count(*) FROM tor)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM wi), 0, (SELECT count(*) FROM ti), (SELECT count(*) FROM ti)
"""

LOAD_ALL_OR_NOTHING_SQL = f"""
WITH {LOAD_CHAIN_SQL},
refused AS (
  SELECT (SELECT count(*) FROM nc) > (SELECT count(*) FROM wc)
      OR (SELECT count(*) FROM no) > (SELECT count(*) FROM wo)
      OR (SELECT count(*) FROM ni) > (SELECT count(*) FROM wi) AS any_refused
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(CASE WHEN any_refused THEN rows_before ELSE rows_before + written END AS BIGINT) AS rows_after,
       CASE WHEN any_refused THEN 'unchanged' ELSE 'loaded' END AS outcome
FROM (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_store) AS rows_before,
         (SELECT count(*) FROM wc) AS written
  UNION ALL SELECT 'orders', (SELECT count(*) FROM order_store), (SELECT count(*) FROM wo)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_item_store), (SELECT count(*) FROM wi)
), refused
"""


def _resume_sql() -> str:
    from ordersmith.plans.sql_expressions import money_sql, whole_number_sql

    return f"""
WITH i0 AS (SELECT *, {whole_number_sql('quantity')} AS qty, {money_sql('unit_price')} AS price FROM order_item_rows),
kept AS (
  SELECT DISTINCT order_id, line_no, sku, qty AS quantity, price AS unit_price, category FROM i0
  WHERE NOT (coalesce(qty <= 0, false) OR coalesce(price <= 0, false))
    AND order_id IN (SELECT order_id FROM order_store)
    AND line_no IS NOT NULL AND sku IS NOT NULL AND category IS NOT NULL AND qty IS NOT NULL AND price IS NOT NULL
),
new AS (SELECT * FROM kept k WHERE NOT EXISTS
          (SELECT 1 FROM order_item_store s WHERE s.order_id = k.order_id AND s.line_no = k.line_no))
SELECT * FROM new n
WHERE (SELECT count(*) FROM new m WHERE m.order_id = n.order_id AND m.line_no = n.line_no) = 1
"""


RESUME_INTERRUPTED_LOAD_SQL = _resume_sql()


def load_refusals(results: dict[str, tuple[LoadResult, DataFrame]]) -> DataFrame:
    """The distinct rows each load refused, with the key as text and the reason."""
    from ordersmith.schema import TARGETS

    parts = []
    for name, (_, staged) in results.items():
        key = TARGETS[name].key
        parts.append(staged.where(F.col("load_issue").isNotNull()).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("/", *[F.col(k).cast("string") for k in key]).alias("key_value"),
            "load_issue",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_refusals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned feeds into targets over the store and list what was refused."""
    work, targets, batch = _prepare(spark, folder, "load-refusals")
    return load_refusals(load_batch(spark, batch.kept(), targets, work))


LOAD_REFUSALS_SQL = f"""
WITH {LOAD_CHAIN_SQL}
SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value,
       CASE WHEN customer_id IN (SELECT customer_id FROM nc GROUP BY customer_id HAVING count(*) > 1)
            THEN 'conflicting_rows' ELSE 'email_taken' END AS load_issue
FROM (SELECT * FROM nc EXCEPT ALL SELECT * FROM wc)
UNION ALL
SELECT 'orders', CAST(order_id AS VARCHAR),
       CASE WHEN order_id IN (SELECT order_id FROM no GROUP BY order_id HAVING count(*) > 1)
            THEN 'conflicting_rows' ELSE 'missing_parent' END
FROM (SELECT * FROM no EXCEPT ALL SELECT * FROM wo)
UNION ALL
SELECT 'order_items', CAST(order_id AS VARCHAR) || '/' || CAST(line_no AS VARCHAR),
       CASE WHEN (SELECT count(*) FROM ni m WHERE m.order_id = r.order_id AND m.line_no = r.line_no) > 1
            THEN 'conflicting_rows' ELSE 'missing_parent' END
FROM (SELECT * FROM ni EXCEPT ALL SELECT * FROM wi) r
"""


def concurrent_loads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two load runs write the same targets at once; report keys and rows per target.

    The runs load the cleaned feeds split in two by landing day (even and odd days, so
    they share customers and parents) from two threads.  Each target's lock serialises
    the inserts, so no key is stored twice and no writable row is lost.
    """
    from concurrent.futures import ThreadPoolExecutor

    from ordersmith.plans.cleaning import JudgedBatch
    from ordersmith.schema import TARGETS
    from ordersmith.session import new_work_dir
    from ordersmith.sources.tables import read_table

    work = new_work_dir(spark, "concurrent")
    targets = Targets.at(f"{work}/targets", snapshots_folder=folder)
    for t in targets.by_name().values():
        t.ensure(spark)
    feeds = {n: read_table(spark, folder, n) for n in ("customer_rows", "order_rows", "order_item_rows")}
    halves = []
    for parity in (0, 1):
        part = {n: f.where(F.dayofmonth("landed_on") % 2 == parity) for n, f in feeds.items()}
        batch = JudgedBatch(part["customer_rows"], part["order_rows"], part["order_item_rows"],
                            stage_dir=f"{work}/run{parity}")
        halves.append(batch.kept())
    with ThreadPoolExecutor(max_workers=2) as pool:
        runs = list(pool.map(lambda i: load_batch(spark, halves[i], targets, f"{work}/run{i}"), (0, 1)))
    rows = []
    for name, target in targets.by_name().items():
        current = target.read(spark)
        key = list(TARGETS[name].key)
        total = current.count()
        distinct = current.select(*key).distinct().count()
        rows.append((name, total, distinct, total - distinct, runs[0][name][0].written, runs[1][name][0].written))
    return spark.createDataFrame(
        rows, "table_name string, rows_after bigint, distinct_keys bigint, repeated_keys bigint, "
              "written_by_first bigint, written_by_second bigint",
    )
