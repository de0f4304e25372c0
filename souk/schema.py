"""Declared schemas, keys, references and text limits of the marketplace tables.

Every table is read with one of these schemas instead of inferring types, so a
file whose columns do not fit fails the read rather than being cast silently.
Ids are 64-bit, money is decimal(12,2), days are dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
LINE_AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, D, I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", L), ("category_name", S)),
    "sellers": _schema(("seller_id", L), ("seller_name", S), ("origin", S)),
    "products": _schema(
        ("product_id", L), ("product_name", S), ("price", MONEY), ("cogs", MONEY), ("category_id", L)
    ),
    "inventory": _schema(
        ("inventory_id", L), ("product_id", L), ("stock", I), ("warehouse_id", I), ("last_stock_date", D)
    ),
    "customers": _schema(("customer_id", L), ("first_name", S), ("last_name", S), ("state", S)),
    "market_orders": _schema(
        ("order_id", L), ("order_date", D), ("customer_id", L), ("seller_id", L), ("order_status", S)
    ),
    "order_items": _schema(
        ("order_item_id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("price_per_unit", MONEY)
    ),
    "payments": _schema(("payment_id", L), ("order_id", L), ("payment_date", D), ("payment_status", S)),
    "shipments": _schema(
        ("shipping_id", L),
        ("order_id", L),
        ("shipping_date", D),
        ("return_date", D),
        ("shipping_providers", S),
        ("delivery_status", S),
        ("delivery_date", D),
    ),
    "sale_requests": _schema(
        ("request_seq", L),
        ("request_date", D),
        ("received_at", T.TimestampNTZType()),
        ("order_id", L),
        ("customer_id", L),
        ("seller_id", L),
        ("order_item_id", L),
        ("product_id", L),
        ("quantity", I),
    ),
    "registrations": _schema(("customer_id", L), ("registered_on", D)),
}

# The nine retail tables (the sale-request feed and the sign-up days are inputs, not part of the model).
RETAIL_TABLES = (
    "categories",
    "sellers",
    "products",
    "inventory",
    "customers",
    "market_orders",
    "order_items",
    "payments",
    "shipments",
)

# Primary key of each table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Tables that may carry whole-row copies; a key value there identifies one distinct row.
FACT_TABLES = ("market_orders", "order_items", "payments", "shipments", "sale_requests")

# The eight foreign keys: (child table, column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("products", "category_id", "categories"),
    ("market_orders", "customer_id", "customers"),
    ("market_orders", "seller_id", "sellers"),
    ("order_items", "order_id", "market_orders"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "market_orders"),
    ("shipments", "order_id", "market_orders"),
    ("inventory", "product_id", "products"),
)

# Declared text limits in characters: (table, column, limit).
TEXT_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("categories", "category_name", 25),
    ("customers", "first_name", 20),
    ("customers", "last_name", 20),
    ("customers", "state", 20),
    ("sellers", "seller_name", 30),
    ("sellers", "origin", 15),
    ("products", "product_name", 80),
    ("market_orders", "order_status", 15),
    ("payments", "payment_status", 20),
    ("shipments", "shipping_providers", 10),
    ("shipments", "delivery_status", 20),
)
