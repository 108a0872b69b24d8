"""Table specifications: column types, keys, required columns and defaults.

The targets are typed and constrained; the feeds carry text as it was sent.  Both are
described here once and every job reads its columns, keys and rules from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    parent: str | None = None
    parent_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


MONEY = T.DecimalType(12, 2)

# Target tables, as a load leaves them.
CUSTOMERS = TableSpec(
    name="customers",
    schema=T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    key=("customer_id",),
    required=("customer_id", "email", "full_name", "signup_date", "is_active"),
    defaults={"is_active": True},
)

ORDERS = TableSpec(
    name="orders",
    schema=T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("currency", T.StringType()),
    ]),
    key=("order_id",),
    required=("order_id", "customer_id", "order_ts", "status", "total_amount", "currency"),
    parent="customers",
    parent_key="customer_id",
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("category", T.StringType()),
    ]),
    key=("order_id", "line_no"),
    required=("order_id", "line_no", "sku", "quantity", "unit_price", "category"),
    parent="orders",
    parent_key="order_id",
)

TARGETS = {spec.name: spec for spec in (CUSTOMERS, ORDERS, ORDER_ITEMS)}

# Feed tables: ids as sent, every other field as text, plus the landing day.
CUSTOMER_ROWS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("is_active", T.StringType()),
    T.StructField("landed_on", T.DateType()),
])

ORDER_ROWS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_ts", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("landed_on", T.DateType()),
])

ORDER_ITEM_ROWS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("landed_on", T.DateType()),
])

FEEDS = {
    "customer_rows": CUSTOMER_ROWS,
    "order_rows": ORDER_ROWS,
    "order_item_rows": ORDER_ITEM_ROWS,
}

# Which target each feed loads into.
FEED_TARGET = {"customer_rows": "customers", "order_rows": "orders", "order_item_rows": "order_items"}

# Store tables holding what an earlier load left in each target.
STORE_TABLE = {"customers": "customer_store", "orders": "order_store", "order_items": "order_item_store"}

# The four order states the orders target accepts, exactly as written.
ALLOWED_STATUSES = ("placed", "shipped", "cancelled", "refunded")
