"""Structured Streaming jobs over the daily feed folders.

* :func:`start_customer_dedup` keeps the winning customers row per email as streaming
  state (an aggregation of ``max(struct(...))``, the same winner rule as the batch
  cleaning).
* :func:`start_order_load` and :func:`start_item_load` add new orders and lines to tables
  whose stored rows never change.  Rows whose parent has not arrived yet wait for it.
  Every accepted row is kept with its landing day, and :func:`loaded_orders` and
  :func:`loaded_items` pick the earliest of each key, so the tables don't depend on the
  order in which files arrive.  Rows that break a rule are set aside, whole and with the
  reason; :func:`rejected_orders` and :func:`rejected_items` read them.
* :func:`start_daily_metrics` follows the accepted orders and keeps each day's number of
  orders and revenue.  There is no watermark: a late order still counts in its own day.

Each micro-batch writes only folders named after it.  One that is repeated after a crash
replaces its own rows, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordersmith.functions import is_valid_email, normalize_email, rounded_mean, utc_day
from ordersmith.operators.dedup import keep_best
from ordersmith.plans.cleaning import (
    customer_survivor_order,
    customer_values,
    item_reject_reason,
    item_values,
    order_reject_reason,
    order_values,
)
from ordersmith.schema import CUSTOMER_ROWS, ORDER_ITEM_ROWS, ORDER_ROWS, ORDER_ITEMS, ORDERS, TableSpec

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Files are read however much older they are than the newest one: feeds can arrive late or be restored.
MAX_FILE_AGE = "36500d"


def feed_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 8) -> DataFrame:
    """A feed folder (``landed_on=...`` subfolders of Parquet files) read as a stream."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE).parquet(source)


# ---------------------------------------------------------------------------
# Customers: latest signup per email


def _winner_struct() -> F.Column:
    payload = [
        F.col("customer_id").cast("int").alias("out_customer_id"),
        F.col("email_norm").alias("out_email"),
        F.col("full_name").alias("out_full_name"),
        F.col("signup_parsed").alias("out_signup_date"),
        F.col("country_norm").alias("out_country_code"),
        F.col("active_flag").alias("out_is_active"),
    ]
    return F.struct(*customer_survivor_order(), *payload)


def start_customer_dedup(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         files_per_batch: int = 8, available_now: bool = True):
    rows = customer_values(feed_stream(spark, source, CUSTOMER_ROWS, files_per_batch))
    cid = F.col("customer_id")
    valid = (
        is_valid_email(F.col("email_norm")) & cid.isNotNull() & cid.between(INT_MIN, INT_MAX)
        & F.col("full_name").isNotNull() & F.col("signup_parsed").isNotNull()
        & F.coalesce(F.length("country_norm") <= 2, F.lit(True))
    )
    winners = rows.where(valid).groupBy("email_norm").agg(F.max(_winner_struct()).alias("winner"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    writer = winners.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_changes)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The customers table as the stream has built it so far: one row per email."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    best = changes.groupBy("email_norm").agg(F.max("winner").alias("w"))
    return best.select(
        F.col("w.out_customer_id").alias("customer_id"),
        F.col("w.out_email").alias("email"),
        F.col("w.out_full_name").alias("full_name"),
        F.col("w.out_signup_date").alias("signup_date"),
        F.col("w.out_country_code").alias("country_code"),
        F.col("w.out_is_active").alias("is_active"),
    )


# ---------------------------------------------------------------------------
# Insert-only loads that hold children until their parent arrives


def _batches(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """What micro-batches (those with a number under ``before``) have written to ``folder``."""
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_batch(schema)).parquet(folder)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType())])


def _write_batch(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows to its own folder and read them back.

    There are at most as many files as tasks run at once.  Streams that follow a folder take
    a number of files at a time, so each file more would mean more of their micro-batches.
    """
    path = f"{folder}/batch={batch_id}"
    rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _place(fresh: DataFrame, arrived: DataFrame, stored: DataFrame, stored_parents: DataFrame, spec: TableSpec,
           out_dir: str, batch_id: int) -> None:
    """Accept rows with a known parent, and earlier ones whose parent is new; let the others wait.

    ``arrived`` holds the parent keys of this micro-batch.  Stored keys and known parents
    are narrowed to those at hand first, so a small micro-batch never shuffles them.  Both
    are kept while the batch lasts, so a large one shuffles what is stored once and not for
    every table that it writes.
    """
    spark, key, parent = fresh.sparkSession, list(spec.key), spec.parent_key
    columns, parents = fresh.columns, T.StructType([spec.schema[spec.parent_key]])
    taken = stored.select(*key).join(fresh.select(*key).distinct(), key, "left_semi")
    fresh = fresh.join(taken, key, "left_anti").persist()

    now = _write_batch(arrived.select(parent).where(F.col(parent).isNotNull()).distinct(), f"{out_dir}/parents", batch_id)
    before = stored_parents.select(parent).unionByName(_batches(spark, f"{out_dir}/parents", parents, batch_id))
    before = before.join(fresh.select(parent).unionByName(now).distinct(), parent, "left_semi").distinct().persist()
    known = before.unionByName(now).distinct().withColumn("is_known", F.lit(True))
    placed = fresh.join(known, parent, "left").persist()
    waiting = _batches(spark, f"{out_dir}/waiting", fresh.select(*columns).schema, batch_id)
    released = waiting.join(now.join(before, parent, "left_anti"), parent, "left_semi")
    _write_batch(placed.where("is_known is null").select(*columns), f"{out_dir}/waiting", batch_id)
    accepted = placed.where("is_known").select(*columns).unionByName(released.select(*columns))
    _write_batch(accepted, f"{out_dir}/accepted", batch_id)
    placed.unpersist()
    before.unpersist()
    fresh.unpersist()


def _set_aside(batch: DataFrame, sent: dict[str, str], out_dir: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's rejected rows with their columns as ``sent``; returns the others."""
    rejected = batch.where("reject_reason is not null")
    _write_batch(rejected.select(*[F.col(now).alias(name) for name, now in sent.items()], "reject_reason"), f"{out_dir}/rejected", batch_id)
    return batch.where("reject_reason is null")


def _rejected(spark: SparkSession, out_dir: str, feed: T.StructType) -> DataFrame:
    schema = _with_batch(T.StructType([*feed.fields, T.StructField("reject_reason", T.StringType())]))
    return spark.read.schema(schema).parquet(f"{out_dir}/rejected").withColumnRenamed("batch", "batch_id")


def _earliest(accepted: DataFrame, spec: TableSpec, ties: tuple[str, ...]) -> DataFrame:
    """One row per key: the earliest landing day, then the smallest texts by code point."""
    return keep_best(accepted, spec.key, ["landed_on", *ties], [c for c in spec.columns if c not in spec.key], least=True)


def _start(rows: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run ``process`` on each micro-batch, which is read and parsed once."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        process(batch, batch_id)
        batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(once)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


ORDER_TIES = ("status", "amount_text", "ts_text", "currency")
ACCEPTED_ORDER = T.StructType([
    *ORDERS.schema.fields,
    T.StructField("landed_on", T.DateType()), T.StructField("ts_text", T.StringType()),
    T.StructField("amount_text", T.StringType()),
])
# The feed's columns, by the names that they have in a micro-batch.
ORDER_AS_SENT = {c: c for c in ORDER_ROWS.names} | {"order_ts": "ts_text", "total_amount": "amount_text"}


def start_order_load(spark: SparkSession, orders_source: str, customers_source: str, stored_orders: DataFrame,
                     stored_customers: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int = 8,
                     available_now: bool = True) -> StreamingQuery:
    """Load the orders feed; an order waits for its customer.

    A customer counts once any customers-feed row with a valid email names its id, or
    when it is stored.  Both feeds are read as one stream, so each micro-batch sees the
    customers and orders that landed together.  An order without a customer id is rejected.
    """
    customers = feed_stream(spark, customers_source, CUSTOMER_ROWS, files_per_batch)
    orders = feed_stream(spark, orders_source, ORDER_ROWS, files_per_batch)
    arrived = customers.where(is_valid_email(normalize_email("email"))).select("customer_id", F.lit(True).alias("is_parent"))
    typed = order_values(orders).select(
        "order_id", "customer_id", F.col("ts_utc").alias("order_ts"), "status", F.col("amount").alias("total_amount"),
        "currency", "landed_on", F.col("order_ts").alias("ts_text"), F.col("total_amount").alias("amount_text"),
        order_reject_reason(F.col("customer_id").isNull()).alias("reject_reason"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        sound = _set_aside(batch, ORDER_AS_SENT, out_dir, batch_id)
        fresh = sound.where("is_parent is null").select(*ACCEPTED_ORDER.names)
        _place(fresh, batch.where("is_parent"), stored_orders, stored_customers, ORDERS, out_dir, batch_id)

    return _start(typed.unionByName(arrived, allowMissingColumns=True), process, checkpoint, available_now)


def loaded_orders(spark: SparkSession, stored_orders: DataFrame, out_dir: str) -> DataFrame:
    """The orders table as the stream has built it so far: stored rows and one per new order."""
    accepted = _batches(spark, f"{out_dir}/accepted", ACCEPTED_ORDER)
    return stored_orders.select(*ORDERS.columns).unionByName(_earliest(accepted, ORDERS, ORDER_TIES).select(*ORDERS.columns))


def rejected_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order row that broke a rule, as sent, with ``reject_reason`` and the ``batch_id`` that read it."""
    return _rejected(spark, out_dir, ORDER_ROWS)


def accepted_order_stream(spark: SparkSession, orders_dir: str, files_per_batch: int = 64) -> DataFrame:
    """The orders that :func:`start_order_load` accepts, as a stream.

    A repeated micro-batch replaces its files; its orders are then read again.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": MAX_FILE_AGE, "ignoreMissingFiles": True}
    return spark.readStream.schema(_with_batch(ACCEPTED_ORDER)).options(**options).parquet(f"{orders_dir}/accepted")


ITEM_TIES = ("sku", "quantity_text", "price_text", "category")
ACCEPTED_ITEM = T.StructType([
    *ORDER_ITEMS.schema.fields,
    T.StructField("landed_on", T.DateType()), T.StructField("quantity_text", T.StringType()),
    T.StructField("price_text", T.StringType()),
])
ITEM_AS_SENT = {c: c for c in ORDER_ITEM_ROWS.names} | {"quantity": "quantity_text", "unit_price": "price_text"}


def start_item_load(spark: SparkSession, items_source: str, orders_dir: str, stored_items: DataFrame,
                    stored_orders: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int = 8,
                    available_now: bool = True) -> StreamingQuery:
    """Load the order-lines feed; a line waits for its order.

    An order counts when it is stored or once the order load, which writes to
    ``orders_dir``, has accepted it.  Both are read as one stream, so an order that comes
    later than its lines releases them.
    """
    arrived = accepted_order_stream(spark, orders_dir).select("order_id", F.lit(True).alias("is_parent"))
    typed = item_values(feed_stream(spark, items_source, ORDER_ITEM_ROWS, files_per_batch)).select(
        "order_id", "line_no", "sku", F.col("qty").alias("quantity"), F.col("price").alias("unit_price"), "category",
        "landed_on", F.col("quantity").alias("quantity_text"), F.col("unit_price").alias("price_text"),
        item_reject_reason(F.col("order_id").isNull()).alias("reject_reason"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        sound = _set_aside(batch, ITEM_AS_SENT, out_dir, batch_id)
        fresh = sound.where("is_parent is null").select(*ACCEPTED_ITEM.names)
        _place(fresh, batch.where("is_parent"), stored_items, stored_orders, ORDER_ITEMS, out_dir, batch_id)

    return _start(typed.unionByName(arrived, allowMissingColumns=True), process, checkpoint, available_now)


def loaded_items(spark: SparkSession, stored_items: DataFrame, out_dir: str) -> DataFrame:
    """The order lines as the stream has built them so far: stored rows and one per new line."""
    accepted = _batches(spark, f"{out_dir}/accepted", ACCEPTED_ITEM)
    new = _earliest(accepted, ORDER_ITEMS, ITEM_TIES)
    return stored_items.select(*ORDER_ITEMS.columns).unionByName(new.select(*ORDER_ITEMS.columns))


def rejected_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order line that broke a rule, as sent, with ``reject_reason`` and the ``batch_id`` that read it."""
    return _rejected(spark, out_dir, ORDER_ITEM_ROWS)


# ---------------------------------------------------------------------------
# Daily metrics over the orders the stream accepts

DAY_CHANGE = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("orders", T.LongType()), T.StructField("revenue", T.DecimalType(22, 2)),
])


def start_daily_metrics(spark: SparkSession, orders_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 8,
                        available_now: bool = True) -> StreamingQuery:
    """Keep per-day order count and revenue over new orders as they are accepted.

    A micro-batch can bring an earlier row of an order that counts already.  So each one
    writes by how much its orders change the days: what they count for now, less what they
    counted for before.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _write_batch(batch.select(*ACCEPTED_ORDER.names), f"{out_dir}/orders", batch_id)
        seen = _batches(spark, f"{out_dir}/orders", ACCEPTED_ORDER, batch_id)
        seen = seen.join(fresh.select("order_id").distinct(), "order_id", "left_semi")
        after = _earliest(seen.unionByName(fresh), ORDERS, ORDER_TIES).select("*", F.lit(1).alias("sign"))
        before = _earliest(seen, ORDERS, ORDER_TIES).select("*", F.lit(-1).alias("sign"))
        change = after.unionByName(before).groupBy(utc_day("order_ts").alias("date")).agg(
            F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("total_amount")).cast("decimal(22,2)").alias("revenue")
        )
        _write_batch(change, f"{out_dir}/changes", batch_id)

    return _start(accepted_order_stream(spark, orders_dir, files_per_batch), process, checkpoint, available_now)


def daily_metrics_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per UTC day with new orders, as the stream has counted them so far."""
    daily = _batches(spark, f"{out_dir}/changes", DAY_CHANGE).groupBy("date").agg(
        F.sum("orders").alias("orders_count"), F.sum("revenue").cast("decimal(22,2)").alias("total_revenue")
    )
    average = rounded_mean("total_revenue", "orders_count").alias("average_order_value")
    return daily.where("orders_count > 0").select("date", "orders_count", "total_revenue", average).orderBy("date")
