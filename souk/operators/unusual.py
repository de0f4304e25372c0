"""Days on which a seller had far more or far fewer orders than usual for the weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.tables import load


def _median(values: Column, count: int) -> Column:
    """The median of an array of ``count`` numbers; of an even number, the mean of the two in the middle."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) / F.lit(2.0)


def unusual_seller_days(spark: SparkSession, path: str, as_of: str = "2024-12-31", weeks: int = 8, factor: float = 4) -> DataFrame:
    """Days whose orders differ from what is usual for the seller by more than ``factor`` times the usual spread.

    Usual is the median of the same weekday in the ``weeks`` before, and the spread the
    median distance of those days from it, at least 1. Medians keep one past surge from
    hiding the next. A seller's days start with the first order; days without orders
    count as 0 and are reported too if that is unusual. Later days never change a row.
    """
    t = load(spark, path)
    last = F.lit(as_of).cast("date")
    orders = t.orders("seller_id", "order_date", where=(F.col("order_date") <= last) & F.col("seller_id").isNotNull())
    # From here on there is one row per seller and day, however many orders a seller has.
    counts = orders.groupBy("seller_id", "order_date").agg(F.count("*").alias("orders")).join(t.sellers.select("seller_id"), "seller_id", "left_semi")
    days = counts.groupBy("seller_id").agg(F.min("order_date").alias("first")).select(
        "seller_id", F.explode(F.sequence("first", last)).alias("order_date"))
    filled = days.join(counts, ["seller_id", "order_date"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    before = Window.partitionBy("seller_id", F.dayofweek("order_date")).orderBy("order_date").rowsBetween(-weeks, -1)
    judged = filled.withColumn("past", F.collect_list("orders").over(before)).where(F.size("past") == weeks)
    usual = judged.withColumn("usual_orders", _median(F.col("past"), weeks))
    distances = F.transform("past", lambda n: F.abs(n - F.col("usual_orders")))
    return usual.withColumn("spread", F.greatest(_median(distances, weeks), F.lit(1.0))).where(
        F.abs(F.col("orders") - F.col("usual_orders")) > factor * F.col("spread")
    ).select("seller_id", "order_date", "orders", "usual_orders", "spread")


UNUSUAL_SELLER_DAYS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, seller_id FROM market_orders
           WHERE order_date <= DATE '2024-12-31' AND seller_id IN (SELECT seller_id FROM sellers)),
r AS (SELECT seller_id, unnest(generate_series(min(order_date), DATE '2024-12-31', INTERVAL 1 DAY)) AS day FROM o GROUP BY 1),
c AS (SELECT seller_id, order_date, count(*) AS n FROM o GROUP BY 1, 2),
d AS (SELECT r.seller_id, CAST(r.day AS DATE) AS order_date, coalesce(c.n, 0) AS orders
      FROM r LEFT JOIN c ON c.seller_id = r.seller_id AND c.order_date = r.day),
p AS (SELECT *, list(orders) OVER (PARTITION BY seller_id, dayofweek(order_date) ORDER BY order_date
                                   ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS past FROM d),
u AS (SELECT *, list_aggregate(past, 'median') AS usual_orders FROM p WHERE len(past) = 8),
s AS (SELECT *, greatest(list_aggregate(list_transform(past, lambda x: abs(x - usual_orders)), 'median'), 1.0) AS spread FROM u)
SELECT seller_id, order_date, orders, usual_orders, spread FROM s WHERE abs(orders - usual_orders) > 4 * spread
"""
