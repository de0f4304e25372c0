"""The marketplace tables as one bundle of lazily read DataFrames.

Fact tables (orders, lines, payments, shipments, sale requests) may hold
whole-row copies of a row. Rows that share a key value are copies, so a copy
is removed by keeping one row per key; that keeps column pruning intact (only
the columns a report uses are read and shuffled).

Order lines, payments and shipments are clustered by ``order_id`` before their
copies are removed: the dedup then runs inside that one shuffle and the rows
arrive already hash-partitioned for the join with the order headers, which are
deduplicated by ``order_id`` as well. Joining them to orders (or to each other)
therefore costs one shuffle per side instead of two.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.expressions import line_amount
from souk.schema import FACT_TABLES, PRIMARY_KEYS
from souk.session import spread
from souk.sources.parquet import read_table, table_path


# Tables whose rows hang off an order; their copies are removed after clustering by order_id.
ORDER_CHILDREN = ("order_items", "payments", "shipments")


# Marker file of a folder that is more than landed tables. Its line is either ``database NAME``, for a store written by
# ``plans.build`` (tables stored once per row, order tables bucketed), or ``history FOLDER``, for a sales book kept by
# ``plans.daily`` (sales posted on top of the tables in that folder).
MARKER = "_RETAIL_STORE"
# Tables that a sales book adds rows to.
POSTED_TABLES = ("market_orders", "order_items")


@dataclass
class RetailTables:
    """Lazy access to the marketplace tables under one root folder.

    ``deduplicate`` removes whole-row copies from the fact tables; it is off
    for a store built by ``plans.build``, whose tables hold each row once.
    A store's tables that the session catalog has in ``database`` at the same
    location are read through the catalog, so their buckets by ``order_id`` let
    joins between order tables run without a shuffle.

    ``book`` is the folder of a sales book over these tables. Posted orders and
    lines then follow the history's, and stock is what the posted sales left. Only
    ``runs`` that are complete count, as found when the book was opened.
    """

    spark: SparkSession
    root: str
    deduplicate: bool = True
    database: str | None = None
    book: str | None = None
    runs: tuple[str, ...] = ()

    def with_runs(self, runs: list[str]) -> RetailTables:
        """The same tables with only these runs of the sales book."""
        return replace(self, runs=tuple(runs))

    def without_runs(self) -> RetailTables:
        """The history alone."""
        return self.with_runs([])

    def posted(self, name: str) -> DataFrame:
        """What the completed runs of the sales book stored under ``name``."""
        return self.spark.read.parquet(os.path.join(self.book, name)).where(F.col("run").isin(*self.runs))

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, copies included, with the completed runs of a sales book."""
        history = self.history(name)
        if self.runs and name in POSTED_TABLES:
            return history.unionByName(self.posted(name).select(*history.columns))
        if self.runs and name == "inventory":
            sold = self.posted("stock").groupBy("inventory_id").agg(F.sum("units_sold").alias("sold"))
            left = F.col("stock") - F.coalesce(F.col("sold"), F.lit(0))
            return history.join(sold, "inventory_id", "left").withColumn("stock", left.cast("int")).select(*history.columns)
        return history

    def history(self, name: str) -> DataFrame:
        """The table exactly as stored, without what was posted later."""
        if self.database and registered_at(self.spark, f"{self.database}.{name}", table_path(self.root, name)):
            return self.spark.table(f"{self.database}.{name}")
        return read_table(self.spark, self.root, name)

    def table(self, name: str, *columns: str, where: Column | None = None, by_order: bool = True) -> DataFrame:
        """The table with whole-row copies counted once, optionally filtered and projected.

        ``by_order=False`` is for reports that join nothing on ``order_id``: rows
        without one then spread over all tasks instead of meeting in one.

        ``where`` is applied before copies are removed: copies are identical, so
        the result is the same, and the filter still reaches the Parquet scan.
        """
        df = self.raw(name)
        if where is not None:
            df = df.where(where)
        if columns:
            key = PRIMARY_KEYS[name]
            cols = list(columns) if key in columns else [key, *columns]
            df = df.select(*cols)
        if self.deduplicate and name in FACT_TABLES:
            key = PRIMARY_KEYS[name]
            if by_order and name in ORDER_CHILDREN and "order_id" in df.columns:
                # One shuffle by order_id serves both the dedup and the order join.
                df = spread(df, "order_id").dropDuplicates(["order_id", key])
            else:
                df = spread(df, key).dropDuplicates([key])
        return df

    # Named accessors for readability in reports.
    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def inventory(self) -> DataFrame:
        return self.table("inventory")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    def orders(self, *columns: str, where: Column | None = None) -> DataFrame:
        return self.table("market_orders", *columns, where=where)

    def lines(self, *columns: str, amount: bool = True, where: Column | None = None, by_order: bool = True) -> DataFrame:
        """Distinct order lines, with ``total_sale`` = quantity x unit price when ``amount``."""
        cols = list(columns) if columns else ["order_id", "product_id", "quantity", "price_per_unit"]
        if amount:
            for c in ("quantity", "price_per_unit"):
                if c not in cols:
                    cols.append(c)
        df = self.table("order_items", *cols, where=where, by_order=by_order)
        if amount:
            df = df.withColumn("total_sale", line_amount(F.col("quantity"), F.col("price_per_unit")))
        return df

    def payments(self, *columns: str, where: Column | None = None) -> DataFrame:
        return self.table("payments", *columns, where=where)

    def shipments(self, *columns: str, where: Column | None = None, by_order: bool = True) -> DataFrame:
        return self.table("shipments", *columns, where=where, by_order=by_order)

    def sale_requests(self, *columns: str, where: Column | None = None) -> DataFrame:
        return self.table("sale_requests", *columns, where=where)


# What this process has found in folders' marker files, by (Spark application, folder).
_markers: dict[tuple[str, str], tuple[str, str] | None] = {}


def write_marker(spark: SparkSession, root: str, kind: str, value: str) -> None:
    """Mark the folder ``root``, which must not have a marker yet."""
    spark.createDataFrame([(f"{kind} {value}",)], "line string").coalesce(1).write.mode("errorifexists").text(os.path.join(root, MARKER))
    _markers.pop((spark.sparkContext.applicationId, root), None)


def read_marker(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """Kind and value of the folder's marker, read once per session; None for a landed folder."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _markers:
        try:
            kind, value = spark.read.text(os.path.join(root, MARKER)).first()[0].split(" ", 1)
            _markers[key] = (kind, value)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            _markers[key] = None
    return _markers[key]


def completed_runs(spark: SparkSession, book: str) -> DataFrame | None:
    """The days that completed runs of a sales book have posted (run, sale_day), or None before the first."""
    try:
        return spark.read.schema("sale_day date, run string").parquet(os.path.join(book, "completed"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def registered_at(spark: SparkSession, name: str, location: str) -> bool:
    """Whether the session catalog has table ``name`` stored at ``location`` (catalog metadata only)."""
    if not spark.catalog.tableExists(name):
        return False
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return bool(rows) and rows[0]["data_type"].rstrip("/").endswith(location.rstrip("/").split(":", 1)[-1])


def load(spark: SparkSession, root: str, deduplicate: bool | None = None) -> RetailTables:
    """Open the marketplace tables under ``root``: a landed folder, a store, or a sales book over either.

    Copies are removed unless ``root`` is a store (or ``deduplicate`` says otherwise).
    """
    kind, value = read_marker(spark, root) or (None, None)
    if kind == "history":
        tables, done = load(spark, value, deduplicate), completed_runs(spark, root)
        runs = [] if done is None else [r["run"] for r in done.select("run").distinct().collect()]
        return replace(tables, book=root, runs=tuple(sorted(runs)))
    return RetailTables(spark, root, value is None if deduplicate is None else deduplicate, value)
