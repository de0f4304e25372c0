"""Customer reports: value, ranking, segmentation, activity.

Every report aggregates per ``customer_id`` before it touches the customer
table. A bulk buyer can own a large share of all orders; partial (map-side)
aggregation folds its rows before the shuffle, and the join to customers then
sees one row per customer. Joins that must keep one row per order use shapes
adaptive execution can split when one customer is hot (inner joins, or the
order side of a left join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.expressions import as_date, full_name, money, ratio_half_up
from souk.functions.ranking import dense_rank_global, materialize, ntile_global
from souk.operators.common import DISTINCT_FACTS, order_lines, sql_name, sql_ratio
from souk.tables import load


# Parts that a customer's orders are split into where each of them meets a figure of the customer.
CUSTOMER_PARTS = 16


def _customer_totals(spark: SparkSession, path: str, grain: str = "line") -> DataFrame:
    """Per customer id: joined line count (or distinct orders with lines, for ``grain="order"``)
    and summed line amount (NULL if none defined).

    Lines are folded per order first; the order rows then fold per customer,
    so the distinct-order count needs no separate distinct aggregation.
    """
    t = load(spark, path)
    joined = order_lines(t, "customer_id").where(F.col("customer_id").isNotNull())
    per_order = joined.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_sale").alias("amount")
    )
    count = F.sum("lines") if grain == "line" else F.count(F.lit(1))
    return per_order.groupBy("customer_id").agg(count.alias("line_count"), F.sum("amount").alias("revenue"))


def _order_customer_ids(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-NULL customer ids that appear on orders; copies need no dedup here."""
    t = load(spark, path)
    return t.raw("market_orders").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


# ------------------------------------------------------------------ reports


def top_customers_by_state(spark: SparkSession, path: str, n: int = 5, grain: str = "line") -> DataFrame:
    """In each state, customers ranked by order-line count, then revenue; rank <= n, ties kept.

    ``grain="order"`` counts distinct orders with lines instead of lines.

    Rank filters on a partitioned window let Spark keep only the top rows per
    state on each task before the shuffle (a partial group limit), so a state
    holding most customers does not reach one task whole.
    """
    t = load(spark, path)
    per = _customer_totals(spark, path, grain).join(t.customers, "customer_id")
    w = Window.partitionBy("state").orderBy(F.col("line_count").desc(), F.col("revenue").desc_nulls_first())
    ranked = per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "customer_id",
        full_name().alias("customer_name"),
        "state",
        F.col("line_count").cast("bigint").alias("total_orders"),
        money("revenue").alias("total_sales"),
        F.col("rank").cast("bigint").alias("rank"),
    )


TOP_CUSTOMERS_BY_STATE_SQL = f"""
WITH {DISTINCT_FACTS},
per AS (SELECT o.customer_id, count(*) AS n, sum(l.amt) AS rev FROM l JOIN o ON l.order_id = o.order_id
        GROUP BY o.customer_id),
r AS (SELECT c.customer_id, {sql_name('c')} AS customer_name, c.state, per.n, per.rev,
             rank() OVER (PARTITION BY c.state ORDER BY per.n DESC, per.rev DESC NULLS FIRST) AS rk
      FROM per JOIN customers c ON c.customer_id = per.customer_id)
SELECT customer_id, customer_name, state, CAST(n AS BIGINT) AS total_orders,
       CAST(rev AS DECIMAL(38,2)) AS total_sales, CAST(rk AS BIGINT) AS rank
FROM r WHERE rk <= 5
"""


def average_order_value(spark: SparkSession, path: str, more_than: int = 5, n: int | None = 10,
                        grain: str = "line") -> DataFrame:
    """Revenue per order line for customers with more than ``more_than`` lines; top ``n`` by it.

    ``grain="order"`` averages per distinct order instead; ``n=None`` keeps every customer.
    """
    t = load(spark, path)
    per = _customer_totals(spark, path, grain).where(F.col("line_count") > more_than).join(t.customers, "customer_id")
    out = per.select(
        "customer_id",
        full_name().alias("customer_name"),
        ratio_half_up("revenue", "line_count", num_scale=2, den_scale=0).alias("average_order_value"),
        F.col("line_count").cast("bigint").alias("total_orders"),
    )
    if n is not None:
        out = out.orderBy(F.col("average_order_value").desc_nulls_first(), F.col("customer_id").asc()).limit(n)
    return out


AVERAGE_ORDER_VALUE_SQL = f"""
WITH {DISTINCT_FACTS},
per AS (SELECT o.customer_id, count(*) AS n, sum(l.amt) AS rev FROM l JOIN o ON l.order_id = o.order_id
        GROUP BY o.customer_id HAVING count(*) > 5)
SELECT c.customer_id, {sql_name('c')} AS customer_name,
       {sql_ratio('per.rev', 'per.n', 2, 0)} AS average_order_value, CAST(per.n AS BIGINT) AS total_orders
FROM per JOIN customers c ON c.customer_id = per.customer_id
ORDER BY average_order_value DESC NULLS FIRST, c.customer_id LIMIT 10
"""


def customers_without_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Customers whose id appears on no order (any status or date)."""
    t = load(spark, path)
    return t.customers.join(_order_customer_ids(spark, path), "customer_id", "left_anti")


CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT c.* FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.customer_id = c.customer_id)
"""


def customers_not_in_orders(spark: SparkSession, path: str) -> DataFrame:
    """Customers excluded by the set of customer ids on orders; NULL ids are removed first.

    ``NOT IN`` over a set holding NULL would return nothing, so the NULLs are
    filtered out of the set before the (anti) join.
    """
    t = load(spark, path)
    ids = _order_customer_ids(spark, path)
    return t.customers.join(ids, "customer_id", "left_anti")


CUSTOMERS_NOT_IN_ORDERS_SQL = """
SELECT c.* FROM customers c
WHERE c.customer_id NOT IN (SELECT customer_id FROM market_orders WHERE customer_id IS NOT NULL)
"""


def customers_with_any_order(spark: SparkSession, path: str) -> DataFrame:
    """Customers whose id appears on at least one order."""
    t = load(spark, path)
    return t.customers.join(_order_customer_ids(spark, path), "customer_id", "left_semi")


CUSTOMERS_WITH_ANY_ORDER_SQL = """
SELECT c.* FROM customers c
WHERE EXISTS (SELECT 1 FROM market_orders o WHERE o.customer_id = c.customer_id)
"""


def customer_lifetime_value(spark: SparkSession, path: str, more_than: int = 5, grain: str = "line") -> DataFrame:
    """Revenue of customers with more than ``more_than`` lines, densely ranked over all of them.

    ``grain="order"`` applies the threshold to distinct orders; ``more_than=0``
    keeps every buying customer. The dense rank is computed without a
    single-partition window (see ``functions.ranking``).
    """
    t = load(spark, path)
    per = _customer_totals(spark, path, grain).where(F.col("line_count") > more_than).join(t.customers, "customer_id")
    per = per.select("customer_id", full_name().alias("customer_name"), money("revenue").alias("cltv"))
    ranked = dense_rank_global(per, ["cltv"], [F.col("cltv").desc_nulls_first()], "cltv_rank")
    return ranked.select("customer_id", "customer_name", "cltv", F.col("cltv_rank").cast("bigint"))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {DISTINCT_FACTS},
per AS (SELECT o.customer_id, sum(l.amt) AS rev FROM l JOIN o ON l.order_id = o.order_id
        GROUP BY o.customer_id HAVING count(*) > 5)
SELECT c.customer_id, {sql_name('c')} AS customer_name, CAST(per.rev AS DECIMAL(38,2)) AS cltv,
       CAST(dense_rank() OVER (ORDER BY per.rev DESC NULLS FIRST) AS BIGINT) AS cltv_rank
FROM per JOIN customers c ON c.customer_id = per.customer_id
"""


def classify_customers(spark: SparkSession, path: str, more_than: int = 5, key: str = "name") -> DataFrame:
    """Order and return counts per full name (or per id with ``key="id"``), labelled returning/new.

    Customers without orders are kept with zero counts. Orders are counted per
    customer first; the name grouping then works on one row per customer.
    """
    t = load(spark, path)
    per_customer = (
        t.orders("customer_id", "order_status")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("order_status") == "Returned").alias("returned"),
        )
    )
    joined = t.customers.join(per_customer, "customer_id", "left")
    group = full_name().alias("full_name") if key == "name" else F.col("customer_id")
    out = joined.groupBy(group).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("total_returned"),
    )
    return out.withColumn(
        "customer_type", F.when(F.col("total_returned") > more_than, "returning").otherwise("new")
    )


CLASSIFY_CUSTOMERS_SQL = f"""
WITH {DISTINCT_FACTS},
j AS (SELECT {sql_name('c')} AS full_name, o.order_id, o.order_status
      FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id)
SELECT full_name, CAST(count(order_id) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE order_status = 'Returned') AS BIGINT) AS total_returned,
       CASE WHEN count(*) FILTER (WHERE order_status = 'Returned') > 5 THEN 'returning' ELSE 'new' END
         AS customer_type
FROM j GROUP BY full_name
"""


def customers_with_orders(spark: SparkSession, path: str) -> DataFrame:
    """Every customer with each of their orders; a customer with none gets one NULL-order row.

    Written as (orders inner-join customers) union (customers without orders)
    rather than one left join, so a hot customer's orders can be split across
    tasks by adaptive skew handling.
    """
    t = load(spark, path)
    customers = t.customers.select("customer_id", full_name().alias("customer_name"))
    orders = t.orders("customer_id").where(F.col("customer_id").isNotNull())
    matched = orders.join(customers, "customer_id").select("customer_id", "customer_name", "order_id")
    unmatched = (
        customers.join(_order_customer_ids(spark, path), "customer_id", "left_anti")
        .withColumn("order_id", F.lit(None).cast("bigint"))
    )
    return matched.unionByName(unmatched)


CUSTOMERS_WITH_ORDERS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT c.customer_id, {sql_name('c')} AS customer_name, o.order_id
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
"""


def orders_with_customers(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct order with its matched customer; unmatched orders get NULL id and name ' '."""
    t = load(spark, path)
    customers = t.customers.select(F.col("customer_id").alias("cid"), "first_name", "last_name")
    orders = t.orders("customer_id")
    joined = orders.join(customers, orders["customer_id"] == customers["cid"], "left")
    return joined.select("order_id", F.col("cid").alias("customer_id"), full_name().alias("customer_name"))


ORDERS_WITH_CUSTOMERS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT o.order_id, c.customer_id, {sql_name('c')} AS customer_name
FROM customers c RIGHT JOIN o ON o.customer_id = c.customer_id
"""


def customer_order_totals(spark: SparkSession, path: str, key: str = "name") -> DataFrame:
    """Per full name: distinct orders (0 if none) and revenue (NULL if none), NULL revenue first."""
    t = load(spark, path)
    order_counts = (
        t.orders("customer_id").where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    )
    revenue = _customer_totals(spark, path).select("customer_id", "revenue")
    joined = t.customers.join(order_counts, "customer_id", "left").join(revenue, "customer_id", "left")
    group = full_name().alias("full_name") if key == "name" else F.col("customer_id")
    out = joined.groupBy(group).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        money(F.sum("revenue")).alias("total_revenue"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_first())


CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT {sql_name('c')} AS full_name, CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_revenue
FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id LEFT JOIN l ON l.order_id = o.order_id
GROUP BY 1 ORDER BY total_revenue DESC NULLS FIRST
"""


def customer_payment_outcomes(spark: SparkSession, path: str, key: str = "name") -> DataFrame:
    """Successful and failed payments per full name, over orders that have a customer and payments."""
    t = load(spark, path)
    per_order = t.payments("order_id", "payment_status").groupBy("order_id").agg(
        F.count_if(F.col("payment_status") == "Payment Successed").alias("ok"),
        F.count_if(F.col("payment_status") == "Payment Failed").alias("failed"),
    )
    per_customer = (
        t.orders("customer_id").join(per_order, "order_id")
        .groupBy("customer_id").agg(F.sum("ok").alias("ok"), F.sum("failed").alias("failed"))
    )
    joined = per_customer.join(t.customers, "customer_id")
    group = full_name().alias("full_name") if key == "name" else F.col("customer_id")
    return joined.groupBy(group).agg(
        F.sum("ok").cast("bigint").alias("successful_payments"),
        F.sum("failed").cast("bigint").alias("failed_payments"),
    )


CUSTOMER_PAYMENT_OUTCOMES_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT {sql_name('c')} AS full_name,
       CAST(count(*) FILTER (WHERE pay.payment_status = 'Payment Successed') AS BIGINT) AS successful_payments,
       CAST(count(*) FILTER (WHERE pay.payment_status = 'Payment Failed') AS BIGINT) AS failed_payments
FROM o JOIN customers c ON c.customer_id = o.customer_id JOIN pay ON pay.order_id = o.order_id
GROUP BY 1
"""


def _category_buyer_ids(spark: SparkSession, path: str, category: str) -> DataFrame:
    """Ids of customers with a line, on an existing order, of a product in a category named ``category``."""
    t = load(spark, path)
    cats = t.categories.where(F.col("category_name") == category).select("category_id")
    products = t.products.select("product_id", "category_id").join(cats, "category_id", "left_semi")
    lines = t.raw("order_items").select("order_id", "product_id").join(products, "product_id", "left_semi")
    order_ids = lines.select("order_id").distinct()
    orders = t.raw("market_orders").select("order_id", "customer_id").join(order_ids, "order_id", "left_semi")
    return orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def category_buyers(spark: SparkSession, path: str, category: str = "pet care") -> DataFrame:
    """Customers who bought at least one product in the category named exactly ``category``.

    Semi joins only: copies and repeat purchases cannot multiply rows.
    """
    t = load(spark, path)
    buyers = t.customers.join(_category_buyer_ids(spark, path, category), "customer_id", "left_semi")
    return buyers.select("customer_id", full_name().alias("customer_name"))


CATEGORY_BUYERS_SQL = f"""
SELECT c.customer_id, {sql_name('c')} AS customer_name FROM customers c
WHERE c.customer_id IN (
  SELECT o.customer_id FROM market_orders o JOIN order_items l ON l.order_id = o.order_id
  JOIN products p ON p.product_id = l.product_id JOIN categories k ON k.category_id = p.category_id
  WHERE k.category_name = 'pet care')
"""


def customers_by_category(spark: SparkSession, path: str, category: str = "Garden Tools") -> DataFrame:
    """Distinct names of customers who bought a product in the category named exactly ``category``."""
    t = load(spark, path)
    buyers = t.customers.join(_category_buyer_ids(spark, path, category), "customer_id", "left_semi")
    return buyers.select(full_name().alias("customer_name")).distinct()


CUSTOMERS_BY_CATEGORY_SQL = f"""
SELECT DISTINCT {sql_name('c')} AS customer_name FROM customers c
WHERE c.customer_id IN (
  SELECT o.customer_id FROM market_orders o JOIN order_items l ON l.order_id = o.order_id
  JOIN products p ON p.product_id = l.product_id JOIN categories k ON k.category_id = p.category_id
  WHERE k.category_name = 'Garden Tools')
"""


def top_spenders(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """Customers whose spend is among the ``n`` highest distinct amounts (dense rank <= n).

    Only the ``n`` top amounts are ranked (a bounded table, broadcast back),
    so no window ever spans all customers.
    """
    t = load(spark, path)
    spend = (
        _customer_totals(spark, path).where(F.col("revenue").isNotNull())
        .join(t.customers, "customer_id")
        .select("customer_id", full_name().alias("customer_name"), money("revenue").alias("total_spent"))
    )
    top = spend.select("total_spent").distinct().orderBy(F.col("total_spent").desc()).limit(n)
    top = top.withColumn("spend_rank", F.dense_rank().over(Window.orderBy(F.col("total_spent").desc())))
    return spend.join(F.broadcast(top), "total_spent").select(
        "customer_id", "customer_name", "total_spent", F.col("spend_rank").cast("bigint")
    )


TOP_SPENDERS_SQL = f"""
WITH {DISTINCT_FACTS},
per AS (SELECT o.customer_id, sum(l.amt) AS rev FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1),
r AS (SELECT c.customer_id, {sql_name('c')} AS customer_name, per.rev,
             dense_rank() OVER (ORDER BY per.rev DESC) AS rk
      FROM per JOIN customers c ON c.customer_id = per.customer_id WHERE per.rev IS NOT NULL)
SELECT customer_id, customer_name, CAST(rev AS DECIMAL(38,2)) AS total_spent, CAST(rk AS BIGINT) AS spend_rank
FROM r WHERE rk <= 5
"""


def customer_spend_quartiles(spark: SparkSession, path: str, buckets: int = 4) -> DataFrame:
    """All customers split into ``buckets`` equal spend tiers, top spenders first (SQL NTILE)."""
    t = load(spark, path)
    spend = t.customers.select("customer_id").join(
        _customer_totals(spark, path).select("customer_id", "revenue"), "customer_id", "left"
    ).select("customer_id", money(F.coalesce(F.col("revenue"), F.lit(0))).alias("total_spent"))
    tiered = ntile_global(spend, [F.col("total_spent").desc(), F.col("customer_id").asc()], buckets, "quartile")
    return tiered.select("customer_id", "total_spent", "quartile")


CUSTOMER_SPEND_QUARTILES_SQL = f"""
WITH {DISTINCT_FACTS},
per AS (SELECT o.customer_id, sum(l.amt) AS rev FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1),
s AS (SELECT c.customer_id, CAST(coalesce(per.rev, 0) AS DECIMAL(38,2)) AS total_spent
      FROM customers c LEFT JOIN per ON per.customer_id = c.customer_id)
SELECT customer_id, total_spent,
       CAST(ntile(4) OVER (ORDER BY total_spent DESC, customer_id ASC) AS INTEGER) AS quartile
FROM s
"""


def _order_amounts(spark: SparkSession, path: str) -> DataFrame:
    """One row per order that has lines: customer_id, order_id, order_date, order_amount."""
    t = load(spark, path)
    return order_lines(t, "customer_id", "order_date").groupBy("order_id", "customer_id", "order_date").agg(
        money(F.sum("total_sale")).alias("order_amount")
    )


def customer_running_total(spark: SparkSession, path: str) -> DataFrame:
    """Each order's amount and the customer's running total up to and including it.

    Orders of one customer follow order_date (NULL last), then order_id. A
    window over a whole customer would put a bulk buyer's orders in one task,
    so the sum is split in two: totals per (customer, day) get a running sum
    over days (at most one row per calendar day of a customer), and the
    orders of one (customer, day) get a running sum among themselves. The
    per-order amounts feed both halves, so they are checkpointed once.
    """
    orders = materialize(_order_amounts(spark, path).where(F.col("customer_id").isNotNull()))
    days = orders.groupBy("customer_id", "order_date").agg(F.sum("order_amount").alias("day_amount"))
    earlier_days = (
        Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.select(
        F.col("customer_id").alias("d_customer"), F.col("order_date").alias("d_date"),
        F.sum("day_amount").over(earlier_days).alias("before_day"),
    )
    within_day = (
        Window.partitionBy("customer_id", "order_date").orderBy("order_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    orders = orders.withColumn("in_day", F.sum("order_amount").over(within_day))
    joined = orders.join(
        days, (F.col("customer_id") == F.col("d_customer")) & F.col("order_date").eqNullSafe(F.col("d_date"))
    )
    running = F.when(
        F.col("before_day").isNull() & F.col("in_day").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("before_day"), F.lit(0)) + F.coalesce(F.col("in_day"), F.lit(0)))
    return joined.select("customer_id", "order_id", "order_date", "order_amount", money(running).alias("running_total"))


CUSTOMER_RUNNING_TOTAL_SQL = f"""
WITH {DISTINCT_FACTS},
a AS (SELECT o.customer_id, o.order_id, o.order_date, sum(l.amt) AS amt
      FROM o JOIN l ON l.order_id = o.order_id WHERE o.customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT customer_id, order_id, order_date, CAST(amt AS DECIMAL(38,2)) AS order_amount,
       CAST(sum(amt) OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM a
"""


def order_vs_customer_average(spark: SparkSession, path: str) -> DataFrame:
    """Each order's amount beside the customer's mean order amount and the difference.

    The mean is an aggregate per customer joined back (not a window over the
    customer), so partial aggregation absorbs a customer with very many orders.
    Each mean is given to every part of the customer's orders: no task gets all
    orders of one customer.
    """
    orders = _order_amounts(spark, path).where(F.col("customer_id").isNotNull())
    averages = orders.groupBy("customer_id").agg(
        (F.sum("order_amount").cast("double") / F.count("order_amount")).alias("customer_average")
    )
    joined = orders.withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(CUSTOMER_PARTS))).join(
        averages.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1)).cast("array<bigint>"))),
        ["customer_id", "part"])
    return joined.select(
        "customer_id", "order_id", "order_amount", "customer_average",
        (F.col("order_amount").cast("double") - F.col("customer_average")).alias("difference"),
    )


ORDER_VS_CUSTOMER_AVERAGE_SQL = f"""
WITH {DISTINCT_FACTS},
a AS (SELECT o.customer_id, o.order_id, sum(l.amt) AS amt
      FROM o JOIN l ON l.order_id = o.order_id WHERE o.customer_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT customer_id, CAST(sum(amt) AS DOUBLE) / count(amt) AS avg_amt FROM a GROUP BY 1)
SELECT a.customer_id, a.order_id, CAST(a.amt AS DECIMAL(38,2)) AS order_amount, m.avg_amt AS customer_average,
       CAST(a.amt AS DOUBLE) - m.avg_amt AS difference
FROM a JOIN m ON m.customer_id = a.customer_id
"""


def lapsed_customers(spark: SparkSession, path: str, as_of: str = "2024-12-31", months: int = 6) -> DataFrame:
    """Customers with no order on or after ``as_of`` minus ``months``, with their last order date."""
    t = load(spark, path)
    last = (
        t.raw("market_orders").select("customer_id", "order_date")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    )
    cutoff = F.add_months(as_date(as_of), -months)
    joined = t.customers.join(last, "customer_id", "left")
    kept = joined.where(F.col("last_order_date").isNull() | (F.col("last_order_date") < cutoff))
    return kept.select("customer_id", full_name().alias("customer_name"), "last_order_date")


LAPSED_CUSTOMERS_SQL = f"""
WITH m AS (SELECT customer_id, max(order_date) AS d FROM market_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT c.customer_id, {sql_name('c')} AS customer_name, m.d AS last_order_date
FROM customers c LEFT JOIN m ON m.customer_id = c.customer_id
WHERE m.d IS NULL OR m.d < CAST(DATE '2024-12-31' - INTERVAL 6 MONTH AS DATE)
"""


def unique_customer_count(spark: SparkSession, path: str) -> DataFrame:
    """The exact number of distinct customer ids in the customer table."""
    t = load(spark, path)
    return t.customers.agg(F.count_distinct("customer_id").cast("bigint").alias("unique_customers"))


UNIQUE_CUSTOMER_COUNT_SQL = """
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers FROM customers
"""


def approx_unique_customers(spark: SparkSession, path: str, rsd: float = 0.007) -> DataFrame:
    """Estimated number of distinct customer ids on orders (HyperLogLog++).

    The sketch is built per partition and merged, so the estimate does not
    depend on row order or on how the input is split, and copies cannot count
    twice; no id is shuffled. ``rsd`` is the target relative standard
    deviation: 0.007 gives a 2^15-register sketch whose standard error is
    about 0.6%, so a 2% error bound sits at about 3.5 standard errors.
    """
    t = load(spark, path)
    return t.raw("market_orders").agg(
        F.approx_count_distinct("customer_id", rsd).cast(T.DoubleType()).alias("unique_customers_estimate")
    )
