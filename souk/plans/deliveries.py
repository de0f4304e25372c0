"""Delivery times per shipping provider from stored monthly summaries.

A month's summary is how many of a provider's shipments took how many days. It has
a row per number of days that occurs, however many shipments there are, gives every
percentile exactly, and adds up over months. New months are added to the store; old
ones are never read again.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.session import fresh_run_folder
from souk.tables import load

GROUP = ["shipping_providers", "shipping_month"]


def stored_months(spark: SparkSession, store: str) -> DataFrame | None:
    """The summaries in ``store``, or None before the first."""
    try:
        return spark.read.parquet(os.path.join(store, "delivery_days"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def add_months(spark: SparkSession, path: str, store: str, through: str | None = None) -> None:
    """Summarise the months of shipping after the last stored one, up to the month of ``through``.

    Add a month once its shipments have arrived: those delivered later are missing from it.
    """
    t = load(spark, path)
    months = stored_months(spark, store)
    last = months.agg(F.max("shipping_month")).first()[0] if months is not None else None
    wanted = F.col("shipping_date").isNotNull() & F.col("delivery_date").isNotNull()
    if last is not None:
        wanted = wanted & (F.col("shipping_date") >= F.add_months(F.lit(last), 1))
    if through is not None:
        wanted = wanted & (F.col("shipping_date") <= F.last_day(F.lit(through).cast("date")))
    shipments = t.shipments("shipping_date", "delivery_date", "shipping_providers", where=wanted, by_order=False)
    days = shipments.groupBy(
        "shipping_providers", F.trunc("shipping_date", "month").alias("shipping_month"),
        F.datediff("delivery_date", "shipping_date").alias("days")).agg(F.count("*").alias("shipments"))
    days.write.mode("append").parquet(os.path.join(store, "delivery_days"))


def percentiles(days: DataFrame) -> DataFrame:
    """Shipments and the 50th and 90th percentile of ``days`` per provider and month, and per provider over all months."""
    overall = days.groupBy("shipping_providers", "days").agg(F.sum("shipments").alias("shipments")).withColumn("shipping_month", F.lit(None).cast("date"))
    # A window holds one row per number of days.
    whole = Window.partitionBy(*GROUP)
    both = days.unionByName(overall).withColumn("up_to", F.sum("shipments").over(whole.orderBy("days"))).withColumn("all", F.sum("shipments").over(whole))
    return both.groupBy(*GROUP).agg(F.first("all").alias("shipments"), *[
        F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("days"))).alias(f"p{p}_days") for p in (50, 90)])


def delivery_time_percentiles(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Bring the summaries in ``out`` up to date and return every provider's typical and slow delivery times."""
    store = out or fresh_run_folder(spark, "deliveries")
    add_months(spark, path, store)
    return percentiles(stored_months(spark, store))


DELIVERY_TIME_PERCENTILES_SQL = """
WITH s AS (SELECT shipping_providers, CAST(date_trunc('month', shipping_date) AS DATE) AS shipping_month, delivery_date - shipping_date AS days
           FROM (SELECT DISTINCT * FROM shipments) WHERE shipping_date IS NOT NULL AND delivery_date IS NOT NULL),
b AS (SELECT * FROM s UNION ALL SELECT shipping_providers, NULL, days FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY shipping_providers, shipping_month ORDER BY days) AS n,
             count(*) OVER (PARTITION BY shipping_providers, shipping_month) AS total FROM b)
SELECT shipping_providers, shipping_month, count(*) AS shipments,
       CAST(min(days) FILTER (n * 100 >= total * 50) AS INTEGER) AS p50_days, CAST(min(days) FILTER (n * 100 >= total * 90) AS INTEGER) AS p90_days
FROM r GROUP BY 1, 2
"""
