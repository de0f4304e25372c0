"""Exploration queries: whole-table scans, column domains, shipment splits, order lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.schema import SCHEMAS
from souk.tables import load


def scan_table(spark: SparkSession, path: str, table: str = "market_orders") -> DataFrame:
    """Every row and column of one table, whole-row copies once, nothing filtered."""
    if table not in SCHEMAS:
        raise ValueError(f"unknown table {table!r}")
    return load(spark, path).table(table, by_order=False)


SCAN_TABLE_SQL = "SELECT DISTINCT * FROM market_orders"


def distinct_values(spark: SparkSession, path: str, table: str = "payments",
                    column: str = "payment_status") -> DataFrame:
    """The distinct values of one column, compared exactly (NULL is one value).

    Copies cannot add values, so the raw table is read without a dedup pass.
    """
    return load(spark, path).raw(table).select(column).distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT payment_status FROM payments"


def shipments_by_return(spark: SparkSession, path: str, returned: bool = True) -> DataFrame:
    """Distinct shipments with a return date (``returned``) or without one."""
    cond = F.col("return_date").isNotNull() if returned else F.col("return_date").isNull()
    t = load(spark, path)
    return t.table("shipments", *[f.name for f in SCHEMAS["shipments"].fields[1:]], where=cond, by_order=False)


SHIPMENTS_BY_RETURN_SQL = "SELECT DISTINCT * FROM shipments WHERE return_date IS NOT NULL"


def order_lookup(spark: SparkSession, path: str, order_id: int = 10071, table: str = "payments") -> DataFrame:
    """All distinct rows of ``market_orders`` or ``payments`` carrying one order id.

    The equality filter is pushed into the Parquet scan, where row-group
    statistics skip groups that cannot hold the id.
    """
    if table not in ("market_orders", "payments"):
        raise ValueError("order_lookup reads market_orders or payments")
    return load(spark, path).table(table, where=F.col("order_id") == F.lit(order_id))


ORDER_LOOKUP_SQL = "SELECT DISTINCT * FROM payments WHERE order_id = 10071"
