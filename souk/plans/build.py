"""Build the typed retail tables: read landed files, store each table once per row, register by name.

Fact tables that hang off an order (headers, lines, payments, shipments) are
stored bucketed and sorted by ``order_id``: later joins and per-order folds
between them read matching buckets side by side and need no shuffle. The
catalogue tables are stored as plain Parquet. Every stored table is
registered under its own name in a database of the store, so SQL and
``spark.table`` reach it and no table of another database is touched. The store folder has the same layout as a landed
folder plus a marker, so every report runs on it directly: ``tables.load``
then skips the dedup pass and reads the bucketed tables through the catalog.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.expressions import line_amount
from souk.schema import FACT_TABLES, PRIMARY_KEYS, SCHEMAS
from souk.session import fresh_run_folder
from souk.sources.csv import load_csv
from souk.sources.parquet import table_path
from souk.tables import load, write_marker

BUCKETED_BY_ORDER = ("market_orders", "order_items", "payments", "shipments")


def read_landed(spark: SparkSession, path: str, table: str, source_format: str = "parquet") -> DataFrame:
    """One table with its declared schema (``<path>/<table>.parquet`` or ``.csv``), with sales posted since."""
    if source_format == "csv":
        return load_csv(spark, os.path.join(path, f"{table}.csv"), table)
    return load(spark, path).raw(table)


def store_table(df: DataFrame, table: str, location: str, buckets: int, database: str) -> None:
    """Store one table, copies once, under ``location`` and register it; neither may exist yet.

    Rows are sent to the task that writes their bucket, so a bucket is one file.
    Rows without an order id are spread by their key instead of meeting in one task.
    """
    if table in FACT_TABLES:
        key = [PRIMARY_KEYS[table]]
        if table in BUCKETED_BY_ORDER:
            df, key = df.withColumn("_bucket", F.coalesce("order_id", *key)).repartition(buckets, "_bucket"), ["_bucket", *key]
        df = df.dropDuplicates(key).drop("_bucket")
    # A plain write refuses a folder that exists; registering it then only adds the catalog entry.
    writer = df.write.mode("errorifexists").option("path", location)
    if table in BUCKETED_BY_ORDER:
        writer = writer.bucketBy(buckets, "order_id").sortBy("order_id")
    writer.format("parquet").saveAsTable(f"{database}.{table}")


def build_retail_tables(spark: SparkSession, path: str, out: str | None = None, buckets: int | None = None,
                        source_format: str = "parquet", database: str | None = None,
                        tables: Iterable[str] = tuple(SCHEMAS)) -> DataFrame:
    """Read, type, store once per row and register the tables; return the stored order lines.

    ``out`` must not hold any of the tables yet. ``database`` defaults to a new
    one, whose name the store's marker file keeps.

    A value that does not fit its declared type fails the job. Whole-row
    copies are kept once; text and NULLs are stored unchanged. The returned
    lines carry ``total_sale`` = quantity x price_per_unit (decimal(18,2)).
    """
    run = out or fresh_run_folder(spark, "build_retail_tables")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    database = database or f"retail_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{os.path.join(run, '_catalog')}'")
    for table in tables:
        store_table(read_landed(spark, path, table, source_format), table, table_path(run, table), n, database)
    write_marker(spark, run, "database", database)
    lines = spark.table(f"{database}.order_items")
    return lines.withColumn("total_sale", line_amount(F.col("quantity"), F.col("price_per_unit")))


BUILD_RETAIL_TABLES_SQL = """
SELECT order_item_id, order_id, product_id, quantity, price_per_unit,
       CAST(CAST(quantity AS DECIMAL(18,0)) * price_per_unit AS DECIMAL(18,2)) AS total_sale
FROM (SELECT DISTINCT * FROM order_items)
"""
