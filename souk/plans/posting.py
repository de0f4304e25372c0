"""The sale-posting job: decide the request feed, append sales, write the new stock snapshot.

Outputs land under one fresh run folder and never overwrite an input:

* ``decisions``: one row per distinct request (written first; every other
  output is derived from this stored copy, so the sequential stock fold runs
  once and a lost executor re-reads storage instead of re-running it);
* ``new_market_orders`` and ``new_order_items``: the rows to append;
* ``inventory``: the stock snapshot after all accepted units;
* ``_COMPLETE``: written last; a run folder without it is incomplete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.posting import (
    OUTCOME_COLUMNS,
    POST_SALES_SQL as OPERATOR_POST_SALES_SQL,
    appended_lines,
    appended_orders,
    first_crossings,
    low_stock_rows,
    opening_stock,
    post_sales_decisions,
    reduce_inventory,
)
from souk.session import fresh_run_folder
from souk.tables import load


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker of a run folder (its last write)."""
    spark.createDataFrame([("complete",)], "status string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(folder, "_COMPLETE")
    )


def post_sales(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Post the whole sale-request feed under ``path``; return one outcome row per request.

    ``out`` names the run folder; by default a fresh one under the session's
    checkpoint directory.
    """
    run = out or fresh_run_folder(spark, "post_sales")
    t = load(spark, path)
    post_sales_decisions(spark, path).write.mode("errorifexists").parquet(os.path.join(run, "decisions"))
    decisions = spark.read.parquet(os.path.join(run, "decisions"))
    appended_orders(decisions).write.parquet(os.path.join(run, "new_market_orders"))
    appended_lines(decisions).write.parquet(os.path.join(run, "new_order_items"))
    accepted = decisions.where(F.col("status") == "accepted").select(
        "product_id", "quantity", F.lit(True).alias("accepted")
    )
    reduce_inventory(t.inventory, accepted).write.parquet(os.path.join(run, "inventory"))
    mark_complete(spark, run)
    return spark.read.parquet(os.path.join(run, "decisions")).select(*OUTCOME_COLUMNS)


def low_stock_after_posting(spark: SparkSession, path: str, decisions: DataFrame, below: int = 10) -> DataFrame:
    """Rows under ``below`` after the posted ``decisions``, with the request that first crossed each."""
    t = load(spark, path)
    opening = opening_stock(t.inventory, t.products)
    accepted = decisions.where(F.col("status") == "accepted").select(
        "product_id", "quantity", F.lit(True).alias("accepted")
    )
    closing = reduce_inventory(t.inventory, accepted).select("inventory_id", F.col("stock").alias("closing_stock"))
    crossings = first_crossings(decisions, t.inventory, opening, below)
    return low_stock_rows(t.inventory, closing, crossings, below)


# Reference SQL for the outcome rows (defined beside the decision logic).
POST_SALES_SQL = OPERATOR_POST_SALES_SQL
