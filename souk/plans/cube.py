"""The stored sales summary: orders, units and revenue by month, category and state, with all subtotals.

Lines are folded to one row per month, category and state first. The eight
combinations come from that small table, so the order lines are read once.
An order that spans categories counts in each of them but once elsewhere: one
of its rows is marked, and combinations without the category count the marks.

The small table adds up over different orders. A summary is therefore kept up to
date from new sales alone: what they add is folded in the same way and added. Only
lines of the history that name an order nobody knows need a second look, as a new
sale may bring that order; they are stored beside the summary.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.expressions import line_amount, money
from souk.operators.common import DISTINCT_FACTS
from souk.operators.posting import POSTING_CHECK_CTES, posting_walk_ctes
from souk.plans.daily import open_book, post_days
from souk.plans.posting import mark_complete
from souk.session import fresh_run_folder
from souk.tables import RetailTables, load

# What adds up in a cell; the numbers of known values tell a sum of nothing from a sum of zero.
SUMS = ("orders_by_category", "orders", "lines", "units", "units_known", "revenue", "revenue_known")
CELL = ("order_month", "category_id", "state")


def _per_order(t: RetailTables, lines: DataFrame) -> DataFrame:
    """Order lines (with total_sale) folded to one row per order and category."""
    category = t.products.select("product_id", "category_id").join(t.categories.select("category_id"), "category_id")
    return lines.join(category, "product_id", "left").groupBy("order_id", "category_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.count("quantity").alias("units_known"),
        F.sum("total_sale").alias("revenue"), F.count("total_sale").alias("revenue_known"))


def _cells(t: RetailTables, per_order: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per month, category and state from rows per order and category; ``orders`` has the dates and customers."""
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category_id")) == 1
    dated = per_order.withColumn("first", first).join(orders.select("order_id", "order_date", "customer_id"), "order_id", "left").select(
        F.trunc("order_date", "MM").alias("order_month"), "customer_id", "category_id",
        F.lit(1).alias("orders_by_category"), F.col("first").cast("int").alias("orders"), *SUMS[2:])
    return _by_state(t, dated)


def _by_state(t: RetailTables, dated: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in SUMS]
    per_customer = dated.groupBy("order_month", "customer_id", "category_id").agg(*sums)
    return per_customer.join(t.customers.select("customer_id", "state"), "customer_id", "left").groupBy(*CELL).agg(*sums)


def sales_cells(t: RetailTables) -> DataFrame:
    """The additive summary of all order lines: one row per month, category and state."""
    known = _per_order(t, t.lines("order_id", "product_id", where=F.col("order_id").isNotNull()))
    # Lines that name no order spread over all tasks: only sums are taken of them.
    loose = _per_order(t, t.lines("order_id", "product_id", where=F.col("order_id").isNull(), by_order=False)).select(
        F.lit(None).cast("date").alias("order_month"), F.lit(None).cast("long").alias("customer_id"), "category_id",
        F.lit(0).alias("orders_by_category"), F.lit(0).alias("orders"), *SUMS[2:])
    return _added(_cells(t, known, t.orders("order_date", "customer_id")), _by_state(t, loose))


def _added(*cells: DataFrame) -> DataFrame:
    rows = cells[0]
    for more in cells[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in SUMS]).where("lines > 0")


def with_subtotals(cells: DataFrame) -> DataFrame:
    """The summary with every subtotal, from its cells."""
    split = {f"by_{name}": F.grouping(column) == 0 for name, column in
             (("month", "order_month"), ("category", "category_id"), ("state", "state"))}
    cube = cells.cube(*CELL).agg(*[F.sum(c).alias(c) for c in SUMS], *[on.alias(name) for name, on in split.items()])
    return cube.select(
        *split, *CELL, F.when(F.col("by_category"), F.col("orders_by_category")).otherwise(F.col("orders")).alias("orders"),
        F.when(F.col("units_known") > 0, F.col("units")).alias("units"),
        F.when(F.col("revenue_known") > 0, money("revenue")).alias("revenue"))


def sales_cube(spark: SparkSession, path: str) -> DataFrame:
    """One row per combination of month, category and state and set of values that has an order line.

    Every line counts, whatever its order's status. A missing or unknown month,
    category or state is NULL; ``by_month``, ``by_category`` and ``by_state``
    tell it from a column that does not split the row.
    """
    return with_subtotals(sales_cells(load(spark, path)))


def build_sales_cube(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the sales summary under a run folder (``out``, or a fresh one) and return the stored table."""
    run = out or fresh_run_folder(spark, "build_sales_cube")
    table = os.path.join(run, "sales_cube.parquet")
    sales_cube(spark, path).write.parquet(table)
    mark_complete(spark, run)
    return spark.read.parquet(table)


BUILD_SALES_CUBE_SQL = f"""
WITH {DISTINCT_FACTS},
x AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, g.category_id, c.state, l.order_id, l.quantity, l.amt
      FROM l LEFT JOIN o ON o.order_id = l.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
      LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN categories g ON g.category_id = p.category_id)
SELECT grouping(order_month) = 0 AS by_month, grouping(category_id) = 0 AS by_category, grouping(state) = 0 AS by_state,
       order_month, category_id, state, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amt) AS DECIMAL(38,2)) AS revenue
FROM x GROUP BY CUBE (order_month, category_id, state)
"""


def start_summary(spark: SparkSession, book: str, store: str) -> None:
    """Summarise the history under a sales book; ``update_summary`` adds the posted sales."""
    t = load(spark, book).without_runs()
    orphans = _per_order(t, t.lines("order_id", "product_id", where=F.col("order_id").isNotNull())).join(
        t.orders("order_id"), "order_id", "left_anti")
    _write_version(spark, store, 0, sales_cells(t), orphans, [])


def update_summary(spark: SparkSession, book: str, store: str) -> DataFrame:
    """Add the sales book's runs that the summary in ``store`` lacks; return the summary with all subtotals.

    Neither the history nor earlier runs are read again. Each update stores a new
    version beside the old one; a version that was not finished is passed over.
    """
    t = load(spark, book)
    version, cells, orphans, counted = _last_version(spark, store)
    new = t.with_runs([run for run in t.runs if run not in counted])
    if new.runs:
        orders = new.posted("market_orders")
        lines = new.posted("order_items").withColumn("total_sale", line_amount("quantity", "price_per_unit"))
        # Lines of the history that named these orders before they were known move from "unknown" to the right cells.
        found = orphans.join(orders.select("order_id"), "order_id", "left_semi")
        sums = [F.sum(c).alias(c) for c in SUMS[2:]]
        now = found.unionByName(_per_order(t, lines)).groupBy("order_id", "category_id").agg(*sums)
        before = _cells(t, found, orders.where("false"))
        taken = before.select(*CELL, *[(-F.col(c)).alias(c) for c in SUMS])
        _write_version(spark, store, version + 1, _added(cells, _cells(t, now, orders), taken),
                       orphans.join(orders.select("order_id"), "order_id", "left_anti"), [*counted, *new.runs])
        cells = _last_version(spark, store)[1]
    return with_subtotals(cells)


def _write_version(spark: SparkSession, store: str, version: int, cells: DataFrame, orphans: DataFrame, runs: list[str]) -> None:
    """Store a version; its list of runs, written last, completes it."""
    folder = f"{version}-{uuid.uuid4().hex}"
    cells.write.parquet(os.path.join(store, "cells", folder))
    orphans.write.parquet(os.path.join(store, "orphans", folder))
    spark.createDataFrame([(version, folder, runs)], "version int, folder string, runs array<string>").coalesce(1).write.mode("append").parquet(
        os.path.join(store, "versions"))


def _last_version(spark: SparkSession, store: str) -> tuple[int, DataFrame, DataFrame, list[str]]:
    last = spark.read.parquet(os.path.join(store, "versions")).orderBy(F.desc("version"), "folder").first()
    read = lambda name: spark.read.parquet(os.path.join(store, name, last["folder"]))
    return last["version"], read("cells"), read("orphans"), last["runs"]


def refresh_sales_cube(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Summarise the history, post the waiting sale requests, and bring the summary up to date from them."""
    run = out or fresh_run_folder(spark, "refresh_sales_cube")
    book, store = os.path.join(run, "book"), os.path.join(run, "summary")
    open_book(spark, path, book)
    start_summary(spark, book, store)
    post_days(spark, book)
    return update_summary(spark, book, store)


REFRESH_SALES_CUBE_SQL = f"""
WITH RECURSIVE {POSTING_CHECK_CTES}, {posting_walk_ctes('el')},
sold AS (SELECT rq.*, p.price FROM rq JOIN walk w ON w.request_seq = rq.request_seq JOIN products p ON p.product_id = rq.product_id WHERE w.acc),
o AS (SELECT DISTINCT order_id, order_date, customer_id FROM market_orders
      UNION ALL SELECT order_id, request_date, customer_id FROM sold),
i AS (SELECT DISTINCT * FROM order_items UNION ALL SELECT order_item_id, order_id, product_id, quantity, price FROM sold),
x AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, g.category_id, c.state, i.order_id, i.quantity,
             CAST(CAST(i.quantity AS DECIMAL(18,0)) * i.price_per_unit AS DECIMAL(18,2)) AS amt
      FROM i LEFT JOIN o ON o.order_id = i.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id
      LEFT JOIN products p ON p.product_id = i.product_id LEFT JOIN categories g ON g.category_id = p.category_id)
SELECT grouping(order_month) = 0 AS by_month, grouping(category_id) = 0 AS by_category, grouping(state) = 0 AS by_state,
       order_month, category_id, state, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amt) AS DECIMAL(38,2)) AS revenue
FROM x GROUP BY CUBE (order_month, category_id, state)
"""
