"""Retention reports: how many customers return, and after how long.

Orders are folded per customer and day or month before any per-customer step,
so even a customer with a third of all orders has at most one row per calendar
day there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.expressions import ratio_half_up
from souk.operators.common import DISTINCT_FACTS
from souk.tables import load

DATED = "customer_id is not null and order_date is not null"


def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Per month of first order and later month: how many of the cohort's customers ordered again.

    Orders of every status count; those without a date or a known customer do
    not. Copies of an order cannot change which months a customer has.
    """
    t = load(spark, path)
    months = t.raw("market_orders").where(DATED).groupBy("customer_id").agg(
        F.collect_set(F.trunc("order_date", "MM")).alias("months"))
    active = months.join(t.customers.select("customer_id"), "customer_id").select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.groupBy("cohort_month", since).agg(F.count("*").alias("active_customers"))
    # Every customer is active in the first month, so its count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        ratio_half_up("active_customers", "cohort_size", num_scale=0, den_scale=0, times=100).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM market_orders
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS n FROM c GROUP BY 1),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS n
      FROM m JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, s.n AS cohort_size, a.n AS active_customers,
       CAST(CAST((20000 * a.n + s.n) // (2 * s.n) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) AS retention
FROM a JOIN s USING (cohort_month)
"""


def customer_repeat_purchase_interval(spark: SparkSession, path: str) -> DataFrame:
    """Per customer state: the median days between consecutive orders of one customer.

    Two orders of one day are 0 days apart. The median is exact: it is taken
    from how often each number of days occurs.
    """
    t = load(spark, path)
    days = t.orders("customer_id", "order_date", where=F.expr(DATED)).groupBy("customer_id", "order_date").agg(
        F.count("*").alias("orders"))
    customer = Window.partitionBy("customer_id")
    gap = F.datediff("order_date", F.lag("order_date").over(customer.orderBy("order_date")))
    gaps = days.withColumns({"gap": gap, "all": F.sum("orders").over(customer)}).where("all > 1")
    first = F.col("gap").isNull().cast("long")
    intervals = gaps.join(t.customers.select("customer_id", "state"), "customer_id").select(
        "state", F.explode(F.array(
            F.struct(F.coalesce("gap", F.lit(0)).alias("days"), (1 - first).alias("n"), first.alias("customers")),
            F.struct(F.lit(0).alias("days"), (F.col("orders") - 1).alias("n"), F.lit(0).cast("long").alias("customers")),
        )).alias("i")).select("state", "i.*")
    counted = intervals.groupBy("state", "days").agg(F.sum("n").alias("n"), F.sum("customers").alias("customers"))
    return counted.groupBy("state").agg(
        F.sum("customers").alias("repeat_customers"), F.sum("n").alias("intervals"),
        F.percentile("days", 0.5, F.col("n")).alias("median_days"))


CUSTOMER_REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT c.state, o.customer_id,
             o.order_date - lag(o.order_date) OVER (PARTITION BY o.customer_id ORDER BY o.order_date) AS days
      FROM o JOIN customers c ON c.customer_id = o.customer_id WHERE o.order_date IS NOT NULL)
SELECT state, count(DISTINCT customer_id) AS repeat_customers, count(*) AS intervals, CAST(median(days) AS DOUBLE) AS median_days
FROM g WHERE days IS NOT NULL GROUP BY state
"""
