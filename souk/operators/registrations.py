"""What became of customers after they signed up: who never ordered, and how long a first order takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.tables import load


def registered_non_buyers(spark: SparkSession, path: str, as_of: str = "2024-12-31") -> DataFrame:
    """Customers without any order, with the day they registered and the days since then until ``as_of``.

    Both are NULL for customers whose registration is missing or undated.
    """
    t = load(spark, path)
    buyers = t.raw("market_orders").select("customer_id").where("customer_id is not null")
    idle = t.customers.join(buyers, "customer_id", "left_anti")
    since = F.datediff(F.lit(as_of).cast("date"), F.col("registered_on"))
    return idle.join(t.raw("registrations"), "customer_id", "left").select(
        "customer_id", "first_name", "last_name", "state", "registered_on", since.alias("days_since_registration"))


REGISTERED_NON_BUYERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, c.state, r.registered_on,
       CAST(DATE '2024-12-31' - r.registered_on AS INTEGER) AS days_since_registration
FROM customers c LEFT JOIN registrations r ON r.customer_id = c.customer_id
WHERE c.customer_id NOT IN (SELECT customer_id FROM market_orders WHERE customer_id IS NOT NULL)
"""


def time_to_first_order(spark: SparkSession, path: str, as_of: str = "2024-12-31") -> DataFrame:
    """The share of customers who have ordered within so many days of registering, as known on ``as_of``.

    Customers without an order were watched until ``as_of`` only. They count among
    those ``at_risk`` for that long and not beyond, so recent sign-ups don't make
    buyers look slow (the product-limit estimate of Kaplan and Meier). Customers who
    ordered before they registered, or whose orders are all undated, are left out.
    """
    t = load(spark, path)
    day = F.lit(as_of).cast("date")
    orders = t.raw("market_orders").select("customer_id", "order_date").where(
        F.col("customer_id").isNotNull() & (F.col("order_date").isNull() | (F.col("order_date") <= day)))
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order"), F.lit(True).alias("ordered"))
    watched = (
        t.customers.select("customer_id").join(t.raw("registrations").where(F.col("registered_on") <= day), "customer_id")
        .join(first, "customer_id", "left").where("ordered is null or first_order >= registered_on")
    )
    # One row per number of days: from here on the table is as long as the time watched, not as the number of customers.
    per_day = watched.groupBy(F.datediff(F.coalesce("first_order", day), "registered_on").alias("days")).agg(
        F.count("*").alias("customers"), F.count("first_order").alias("first_orders"))
    so_far, later = Window.orderBy("days"), Window.orderBy(F.desc("days"))
    return (
        per_day.withColumn("at_risk", F.sum("customers").over(later)).where("first_orders > 0")
        .withColumn("share_ordered", 1 - F.product(1 - F.col("first_orders") / F.col("at_risk")).over(so_far))
        .select("days", "at_risk", "first_orders", "share_ordered")
    )


TIME_TO_FIRST_ORDER_SQL = """
WITH o AS (SELECT customer_id, min(order_date) AS first_order FROM market_orders
           WHERE customer_id IS NOT NULL AND (order_date IS NULL OR order_date <= DATE '2024-12-31') GROUP BY 1),
w AS (SELECT coalesce(o.first_order, DATE '2024-12-31') - r.registered_on AS days, o.first_order IS NOT NULL AS ordered
      FROM customers c JOIN registrations r ON r.customer_id = c.customer_id LEFT JOIN o ON o.customer_id = c.customer_id
      WHERE r.registered_on <= DATE '2024-12-31' AND (o.customer_id IS NULL OR o.first_order >= r.registered_on)),
d AS (SELECT days, count(*) AS first_orders FROM w WHERE ordered GROUP BY 1),
a AS (SELECT d.days, (SELECT count(*) FROM w WHERE w.days >= d.days) AS at_risk, d.first_orders FROM d)
SELECT CAST(days AS INTEGER) AS days, at_risk, first_orders,
       1 - product(1 - first_orders / at_risk) OVER (ORDER BY days) AS share_ordered
FROM a
"""
