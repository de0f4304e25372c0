"""Scheduled publication of the business reports.

Runs every business report over the current tables and writes each to its
own dated folder, ``<out>/<report>/report_date=<date>``, so a daily schedule
keeps one partition per run. An existing date folder is never replaced. The reports
are independent Spark jobs over the same inputs, submitted concurrently so
the cluster's scheduler can interleave their stages.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import customers, fulfilment, products, sellers
from souk.plans.build import build_retail_tables
from souk.plans.posting import mark_complete
from souk.schema import RETAIL_TABLES
from souk.session import fresh_run_folder
from souk.tables import read_marker

# The business reports published on each run, by output folder name.
BUSINESS_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "top_selling_products": products.top_selling_products,
    "revenue_by_category": products.revenue_by_category,
    "average_order_value": customers.average_order_value,
    "monthly_sales_trend": fulfilment.monthly_sales_trend,
    "customers_without_purchases": customers.customers_without_purchases,
    "least_selling_category_by_state": products.least_selling_category_by_state,
    "customer_lifetime_value": customers.customer_lifetime_value,
    "low_stock_alerts": products.low_stock_alerts,
    "shipping_delays": fulfilment.shipping_delays,
    "payment_status_breakdown": fulfilment.payment_status_breakdown,
    "top_seller_performance": sellers.top_seller_performance,
    "product_profit_margin": products.product_profit_margin,
    "most_returned_products": products.most_returned_products,
    "orders_pending_shipment": fulfilment.orders_pending_shipment,
    "inactive_sellers": sellers.inactive_sellers,
    "classify_customers": customers.classify_customers,
    "top_customers_by_state": customers.top_customers_by_state,
    "revenue_by_shipping_provider": fulfilment.revenue_by_shipping_provider,
    "revenue_decline": products.revenue_decline,
}


def report_windows(day: dt.date) -> dict[str, dict[str, object]]:
    """The parameters of the reports that look at a window of time, as seen on ``day``."""
    year_ago = day.replace(year=day.year - 1, day=1)
    start = (year_ago + dt.timedelta(days=31)).replace(day=1)
    return {
        "monthly_sales_trend": {"start": start.isoformat(), "end": day.isoformat()},  # the last twelve calendar months
        "revenue_decline": {"base_year": day.year - 2, "year": day.year - 1},  # the last two whole years
        "inactive_sellers": {"as_of": day.isoformat()},
    }


def publish_insight_reports(spark: SparkSession, path: str, out: str | None = None,
                            report_date: str | None = None, parallel_jobs: int = 4) -> DataFrame:
    """Write every business report under ``out`` as seen on ``report_date``; return what was written.

    The result has one row per report: report, report_date, location and the
    number of rows written (counted from the written files). Landed tables are
    stored once per row first, and all reports read that store. A date that was
    published whole is refused. A report appears under its date only when it is
    finished, so after a failure another call for the date writes the others.
    """
    root = out or fresh_run_folder(spark, "publish_insight_reports")
    day = report_date or dt.date.today().isoformat()
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(root).getFileSystem(spark._jsc.hadoopConfiguration())
    finished = os.path.join(root, "_published", f"report_date={day}")
    if files.exists(folder(finished)):
        raise FileExistsError(f"{day} is already published under {root}")
    tables = path
    if (read_marker(spark, path) or ("",))[0] != "database":
        tables = fresh_run_folder(spark, "report-tables")
        build_retail_tables(spark, path, out=tables, tables=RETAIL_TABLES)
    windows = report_windows(dt.date.fromisoformat(day))

    def publish(item: tuple[str, Callable[[SparkSession, str], DataFrame]]) -> tuple[str, str]:
        name, report = item
        location = os.path.join(root, name, f"report_date={day}")
        if not files.exists(folder(location)):
            unfinished = os.path.join(root, "_unfinished", uuid.uuid4().hex)
            report(spark, tables, **windows.get(name, {})).write.parquet(unfinished)
            files.mkdirs(folder(location).getParent())
            if not files.rename(folder(unfinished), folder(location)):
                raise OSError(f"{unfinished} could not be moved to {location}")
        return name, location

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(publish, BUSINESS_REPORTS.items()))
    mark_complete(spark, finished)
    summaries = [
        spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(day).cast("date").alias("report_date"),
            F.lit(location).alias("location"), F.col("rows").cast("bigint"),
        )
        for name, location in written
    ]
    result = summaries[0]
    for part in summaries[1:]:
        result = result.unionByName(part)
    return result
