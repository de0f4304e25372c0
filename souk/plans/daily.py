"""A sales book: sale requests posted day by day on top of a history that stays as it is.

The book is a folder. Its marker names the history, and every posting adds a run
with the orders, lines and stock changes of the days it covers, each day in a
folder of its own. The list of posted days is written last, so a run that did not
finish counts nowhere: not in reports, not for later days, and the next call posts
its days again. ``souk.tables.load`` opens the book as one set of tables, so
every report can be run on it like on any other folder.

Days that wait together are decided together. Requests are taken in the order of
their day and number, so this gives what posting each day by itself would.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.operators.posting import (
    POSTING_CHECK_CTES,
    appended_lines,
    appended_orders,
    decide_requests,
    opening_stock,
    posting_walk_ctes,
    with_taken_keys,
)
from souk.session import fresh_run_folder
from souk.tables import completed_runs, load, write_marker

SALE_DAY = "CAST(received_at AS DATE)"


def open_book(spark: SparkSession, history: str, book: str) -> None:
    """Start a sales book in the folder ``book`` over the tables under ``history``."""
    write_marker(spark, book, "history", history)


def post_days(spark: SparkSession, book: str, until: dt.date | None = None) -> int:
    """Post all days up to ``until`` that the book lacks; return how many there were.

    A day is the date on which requests were received. It is decided against the
    history, the stock and orders that earlier days left, and the keys of all
    requests before, refused ones too. A posted day is closed: requests that are
    delivered for it later are not posted.
    """
    t = load(spark, book)
    requests = t.sale_requests().withColumn("sale_day", F.expr(SALE_DAY))
    if until is not None:
        requests = requests.where(F.col("sale_day") <= F.lit(until))
    taken_orders, taken_lines = t.history("market_orders").select("order_id"), t.history("order_items").select("order_item_id")
    if t.runs:
        # One row per day, so this stays small.
        closed = completed_runs(spark, book).select("sale_day").distinct()
        requests = requests.join(closed, "sale_day", "left_anti")
        earlier = t.posted("requests")
        taken_orders = taken_orders.union(earlier.select("order_id"))
        taken_lines = taken_lines.union(earlier.select("order_item_id"))
    products = t.products
    order = ("sale_day", "request_seq")
    decided = decide_requests(
        with_taken_keys(requests, taken_orders, taken_lines, order), t.customers.select("customer_id"), t.sellers.select("seller_id"),
        products, opening_stock(t.inventory, products), order)

    run = f"run-{uuid.uuid4().hex}"

    def add(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(book, name, f"run={run}")
        rows.write.partitionBy("sale_day").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    decisions = add(decided.withColumn("sale_day", F.expr(SALE_DAY)), "requests")
    days = decisions.select("sale_day").distinct()
    posted = days.count()
    if posted:
        accepted = decisions.where(F.col("status") == "accepted")
        add(appended_orders(decisions, "sale_day"), "market_orders")
        add(appended_lines(decisions, "sale_day"), "order_items")
        add(stock_changes(accepted, t.inventory), "stock")
        days.coalesce(1).write.parquet(os.path.join(book, "completed", f"run={run}"))
    return posted


def stock_changes(accepted: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock before and after each day (sale_day) for every inventory row of a product sold that day."""
    sold = accepted.groupBy("product_id", "sale_day").agg(F.sum("quantity").alias("units_sold"))
    before = Window.partitionBy("product_id").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, -1)
    running = sold.withColumn("earlier", F.coalesce(F.sum("units_sold").over(before), F.lit(0)))
    opening = F.col("stock") - F.col("earlier")
    return inventory.join(running, "product_id").select(
        "sale_day", "inventory_id", "product_id", "warehouse_id", opening.cast("int").alias("opening_stock"), "units_sold",
        (opening - F.col("units_sold")).cast("int").alias("closing_stock"))


def stock_ledger(spark: SparkSession, book: str) -> DataFrame:
    """One row per posted day and inventory row whose product sold: stock before, units sold, stock after."""
    columns = ["sale_day", "inventory_id", "product_id", "warehouse_id", "opening_stock", "units_sold", "closing_stock"]
    t = load(spark, book)
    if not t.runs:
        return stock_changes(spark.createDataFrame([], "product_id long, sale_day date, quantity int"), t.inventory)
    return t.posted("stock").select(*columns)


def post_sales_by_day(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Post all waiting days of the request feed under ``path`` to a new sales book; return its stock ledger."""
    book = out or fresh_run_folder(spark, "sales-book")
    open_book(spark, path, book)
    post_days(spark, book)
    return stock_ledger(spark, book)


POST_SALES_BY_DAY_SQL = f"""
WITH RECURSIVE {POSTING_CHECK_CTES}, {posting_walk_ctes('el')},
sold AS (SELECT CAST(rq.received_at AS DATE) AS sale_day, w.product_id, sum(w.quantity) AS units
         FROM walk w JOIN rq ON rq.request_seq = w.request_seq WHERE w.acc GROUP BY 1, 2),
running AS (SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY sale_day) AS total FROM sold)
SELECT r.sale_day, i.inventory_id, i.product_id, i.warehouse_id, CAST(i.stock - r.total + r.units AS INTEGER) AS opening_stock,
       CAST(r.units AS BIGINT) AS units_sold, CAST(i.stock - r.total AS INTEGER) AS closing_stock
FROM running r JOIN inventory i ON i.product_id = r.product_id
"""
