"""The stored one-row-per-order table behind reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.expressions import money
from souk.operators.common import DISTINCT_FACTS
from souk.plans.posting import mark_complete
from souk.session import fresh_run_folder
from souk.tables import load


def order_facts(spark: SparkSession, path: str) -> DataFrame:
    """Each order with its customer's state, its seller, and what its lines, payments and shipments come to.

    Lines, payments and shipments are folded to one row per order before they meet,
    so several of one kind never multiply another. All are clustered by order id, which
    is the only shuffle they need.
    """
    t = load(spark, path)
    known = F.col("order_id").isNotNull()
    lines = t.lines("order_id", "quantity", where=known).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("total_sale").alias("amount"))
    successful = F.lower(F.trim("payment_status")) == "payment successed"
    paid = t.payments("order_id", "payment_date", where=known & successful).groupBy("order_id").agg(F.min("payment_date").alias("paid_on"))
    shipped = t.shipments("order_id", "shipping_date", "delivery_date", "return_date", where=known).groupBy("order_id").agg(
        F.min("shipping_date").alias("shipped_on"), F.max("delivery_date").alias("delivered_on"), F.min("return_date").alias("returned_on"))
    return (
        t.orders().join(lines, "order_id", "left").join(paid, "order_id", "left").join(shipped, "order_id", "left")
        .join(t.customers.select("customer_id", "state"), "customer_id", "left")
        .join(t.sellers.select("seller_id", "seller_name"), "seller_id", "left")
        .select("order_id", "order_date", "customer_id", "seller_id", "order_status", "state", "seller_name",
                F.coalesce("lines", F.lit(0)).alias("lines"), "units", money("amount").alias("amount"),
                "paid_on", "shipped_on", "delivered_on", "returned_on")
    )


def build_order_facts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the order table under a run folder (``out``, or a fresh one) and return the stored rows."""
    run = out or fresh_run_folder(spark, "build_order_facts")
    table = os.path.join(run, "order_facts.parquet")
    order_facts(spark, path).write.parquet(table)
    mark_complete(spark, run)
    return spark.read.parquet(table)


BUILD_ORDER_FACTS_SQL = f"""
WITH {DISTINCT_FACTS},
li AS (SELECT order_id, count(*) AS lines, sum(quantity) AS units, sum(amt) AS amount FROM l GROUP BY 1),
pa AS (SELECT order_id, min(payment_date) AS paid_on FROM pay WHERE lower(trim(payment_status)) = 'payment successed' GROUP BY 1),
si AS (SELECT order_id, min(shipping_date) AS shipped_on, max(delivery_date) AS delivered_on, min(return_date) AS returned_on FROM sh GROUP BY 1)
SELECT o.order_id, o.order_date, o.customer_id, o.seller_id, o.order_status, c.state, s.seller_name, coalesce(li.lines, 0) AS lines,
       CAST(li.units AS BIGINT) AS units, CAST(li.amount AS DECIMAL(38,2)) AS amount, pa.paid_on, si.shipped_on, si.delivered_on, si.returned_on
FROM o LEFT JOIN li ON li.order_id = o.order_id LEFT JOIN pa ON pa.order_id = o.order_id LEFT JOIN si ON si.order_id = o.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN sellers s ON s.seller_id = o.seller_id
"""
