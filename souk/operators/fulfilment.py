"""Order, payment and shipment reports: status, timing, trends, fulfilment.

Lines, payments and shipments are all clustered by ``order_id`` when their
copies are removed, so folding them per order and joining them to the order
headers happens without further shuffles. Date filters are applied before
copies are removed so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.expressions import days_between, full_name, money, ratio_half_up
from souk.operators.common import DISTINCT_FACTS, order_lines, sql_name, sql_ratio
from souk.tables import load


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    first = day.replace(day=1)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    return first, following - dt.timedelta(days=1)


def shipping_delays(spark: SparkSession, path: str, days: int = 3) -> DataFrame:
    """Shipments sent more than ``days`` days after their order, with customer and order details."""
    t = load(spark, path)
    shipments = t.shipments("order_id", "shipping_date", "shipping_providers")
    orders = t.orders("order_date", "customer_id", "seller_id", "order_status")
    joined = shipments.join(orders, "order_id").withColumn(
        "days_took_to_ship", days_between("shipping_date", "order_date")
    )
    late = joined.where(F.col("days_took_to_ship") > days).join(t.customers, "customer_id")
    return late.select(
        "shipping_id", "customer_id", "first_name", "last_name", "state", "order_id", "order_date", "seller_id",
        "order_status", "shipping_providers", "days_took_to_ship",
    )


SHIPPING_DELAYS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT sh.shipping_id, c.customer_id, c.first_name, c.last_name, c.state, o.order_id, o.order_date, o.seller_id,
       o.order_status, sh.shipping_providers, CAST(sh.shipping_date - o.order_date AS INTEGER) AS days_took_to_ship
FROM sh JOIN o ON o.order_id = sh.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE sh.shipping_date - o.order_date > 3
"""


def payment_status_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Payments per status as stored and each status's percent of all payments."""
    t = load(spark, path)
    per = t.payments("payment_status").groupBy("payment_status").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return per.select(
        "payment_status", F.col("count").cast("bigint"),
        ratio_half_up(F.col("count"), total, num_scale=0, den_scale=0, times=100).alias("status_percentage"),
    )


PAYMENT_STATUS_BREAKDOWN_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT payment_status, count(*) AS n FROM pay GROUP BY 1),
a AS (SELECT count(*) AS total FROM pay)
SELECT payment_status, CAST(n AS BIGINT) AS count, {sql_ratio('n', 'a.total', 0, 0, 100)} AS status_percentage
FROM g, a
"""


def orders_pending_shipment(spark: SparkSession, path: str) -> DataFrame:
    """Successful payments of orders still 'Inprogress', with customer details and both dates."""
    t = load(spark, path)
    paid = t.payments("order_id", "payment_date", where=F.col("payment_status") == "Payment Successed")
    orders = t.orders("customer_id", "order_date", where=F.col("order_status") == "Inprogress")
    joined = paid.join(orders, "order_id").join(t.customers, "customer_id")
    return joined.select(
        "payment_id", "order_id", "customer_id", "first_name", "last_name", "state", "order_date", "payment_date"
    )


ORDERS_PENDING_SHIPMENT_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT pay.payment_id, o.order_id, c.customer_id, c.first_name, c.last_name, c.state, o.order_date, pay.payment_date
FROM pay JOIN o ON o.order_id = pay.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE pay.payment_status = 'Payment Successed' AND o.order_status = 'Inprogress'
"""


def _per_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Per order id with lines: line count and summed line amount (NULL if none defined)."""
    t = load(spark, path)
    return t.lines("order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_sale").alias("amount")
    )


def revenue_by_shipping_provider(spark: SparkSession, path: str, grain: str = "line") -> DataFrame:
    """Per provider: shipment-line pairs, their revenue, and mean order-to-shipping days per pair.

    Lines are folded per order first; a shipment then weighs its order's day
    gap by the order's line count, which equals the mean over pairs.
    ``grain="order"`` counts shipments of orders with lines and weighs each once.
    """
    t = load(spark, path)
    shipments = t.shipments("order_id", "shipping_date", "shipping_providers")
    orders = t.orders("order_date")
    joined = shipments.join(orders, "order_id").join(_per_order_lines(spark, path), "order_id")
    gap = days_between("shipping_date", "order_date")
    if grain == "order":
        joined = joined.withColumn("line_count", F.lit(1).cast("long"))
    out = joined.groupBy("shipping_providers").agg(
        F.sum("line_count").cast("bigint").alias("total_orders"),
        money(F.sum("amount")).alias("total_sales"),
        F.sum(gap.cast("long") * F.col("line_count")).alias("gap_sum"),
        F.sum(F.when(gap.isNotNull(), F.col("line_count"))).alias("gap_count"),
    )
    return out.select(
        "shipping_providers", "total_orders", "total_sales",
        (F.col("gap_sum").cast("double") / F.col("gap_count")).alias("ave_delivery_time"),
    )


REVENUE_BY_SHIPPING_PROVIDER_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT sh.shipping_providers, CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_sales,
       CAST(sum(sh.shipping_date - o.order_date) AS DOUBLE) / count(sh.shipping_date - o.order_date)
         AS ave_delivery_time
FROM sh JOIN o ON o.order_id = sh.order_id JOIN l ON l.order_id = o.order_id
GROUP BY 1
"""


def amount_paid_per_order(spark: SparkSession, path: str, successful_only: bool = False) -> DataFrame:
    """Per order with lines and payments: line amounts summed over line-payment pairs, by date.

    Each line pairs with every payment of its order, so the sum is the line
    total times the payment count. ``successful_only`` counts only
    'Payment Successed' payments.
    """
    t = load(spark, path)
    where = F.col("payment_status") == "Payment Successed" if successful_only else None
    payments = t.payments("order_id", where=where).groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"))
    per = _per_order_lines(spark, path).join(payments, "order_id").join(t.orders("order_date"), "order_id")
    out = per.select(
        "order_id", "order_date",
        money(F.col("amount") * F.col("payments").cast("decimal(20,0)")).alias("total_amount_paid"),
    )
    return out.orderBy(F.col("order_date").asc_nulls_last(), F.col("order_id"))


AMOUNT_PAID_PER_ORDER_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT o.order_id, o.order_date, CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_amount_paid
FROM o JOIN l ON l.order_id = o.order_id JOIN pay ON pay.order_id = o.order_id
GROUP BY 1, 2 ORDER BY o.order_date ASC NULLS LAST, o.order_id
"""


def order_status_counts(spark: SparkSession, path: str, grain: str = "line") -> DataFrame:
    """Lines (or orders, with ``grain="order"``) per simplified status: In Progress, Delivered, Cancelled.

    Statuses other than the four exact values map to NULL, one group.
    """
    t = load(spark, path)
    status = F.col("order_status")
    simplified = (
        F.when(status == "Inprogress", "In Progress")
        .when(status == "Completed", "Delivered")
        .when(status.isin("Returned", "Cancelled"), "Cancelled")
    )
    orders = t.orders("order_status", where=status.isNotNull())
    per = orders.join(_per_order_lines(spark, path), "order_id")
    measure = F.sum("line_count") if grain == "line" else F.count(F.lit(1))
    return per.groupBy(simplified.alias("categorized_status")).agg(measure.cast("bigint").alias("count"))


ORDER_STATUS_COUNTS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT CASE WHEN o.order_status = 'Inprogress' THEN 'In Progress'
            WHEN o.order_status = 'Completed' THEN 'Delivered'
            WHEN o.order_status IN ('Returned', 'Cancelled') THEN 'Cancelled' END AS categorized_status,
       CAST(count(*) AS BIGINT) AS count
FROM o JOIN l ON l.order_id = o.order_id WHERE o.order_status IS NOT NULL GROUP BY 1
"""


def _named_lines(spark: SparkSession, path: str) -> DataFrame:
    """Distinct lines with their order's customer name and the product name (all must match)."""
    t = load(spark, path)
    lines = order_lines(t, "customer_id", line_columns=("product_id",))
    customers = t.customers.select("customer_id", full_name().alias("name"))
    return lines.join(customers, "customer_id").join(t.products.select("product_id", "product_name"), "product_id")


def order_details(spark: SparkSession, path: str) -> DataFrame:
    """Each joined order line with its order id, customer name and product name."""
    return _named_lines(spark, path).select(
        "order_item_id", "order_id", F.col("name").alias("customer_name"), "product_name"
    )


ORDER_DETAILS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT l.order_item_id, o.order_id, {sql_name('c')} AS customer_name, p.product_name
FROM l JOIN o ON o.order_id = l.order_id JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
"""


def customer_products(spark: SparkSession, path: str) -> DataFrame:
    """Which customer bought which product: one row per joined order line."""
    return _named_lines(spark, path).select("order_item_id", F.col("name").alias("full_name"), "product_name")


CUSTOMER_PRODUCTS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT l.order_item_id, {sql_name('c')} AS full_name, p.product_name
FROM l JOIN o ON o.order_id = l.order_id JOIN customers c ON c.customer_id = o.customer_id
JOIN products p ON p.product_id = l.product_id
"""


def orders_in_current_month(spark: SparkSession, path: str, as_of: str = "2024-12-15") -> DataFrame:
    """Orders dated in the calendar month of ``as_of`` whose customer exists, with the customer name."""
    t = load(spark, path)
    first, last = _month_bounds(_day(as_of))
    orders = t.orders("order_date", "customer_id", where=F.col("order_date").between(F.lit(first), F.lit(last)))
    return orders.join(t.customers, "customer_id").select("order_id", "order_date", full_name().alias("customer_name"))


ORDERS_IN_CURRENT_MONTH_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT o.order_id, o.order_date, {sql_name('c')} AS customer_name
FROM o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
"""


def orders_per_year(spark: SparkSession, path: str) -> DataFrame:
    """Distinct orders per calendar year of the order date (NULL dates form one row).

    A distinct count per year is unaffected by copies, so no dedup pass runs.
    """
    t = load(spark, path)
    return t.raw("market_orders").groupBy(F.year("order_date").cast("int").alias("year")).agg(
        F.count_distinct("order_id").cast("bigint").alias("order_count")
    )


ORDERS_PER_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM market_orders GROUP BY 1
"""


def average_delivery_days(spark: SparkSession, path: str) -> DataFrame:
    """Mean order-to-shipping days over shipments without a return date (one row)."""
    t = load(spark, path)
    shipments = t.shipments("order_id", "shipping_date", where=F.col("return_date").isNull())
    joined = shipments.join(t.orders("order_date"), "order_id")
    gap = days_between("shipping_date", "order_date")
    return joined.agg((F.sum(gap.cast("long")).cast("double") / F.count(gap)).alias("avg_delivery_days"))


AVERAGE_DELIVERY_DAYS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT CAST(sum(sh.shipping_date - o.order_date) AS DOUBLE) / count(sh.shipping_date - o.order_date)
         AS avg_delivery_days
FROM sh JOIN o ON o.order_id = sh.order_id WHERE sh.return_date IS NULL
"""


def monthly_sales_trend(spark: SparkSession, path: str, start: str = "2023-08-01",
                        end: str = "2024-07-30") -> DataFrame:
    """Revenue per (year, month) in [start, end], beside the previous listed month's revenue.

    The range filter reaches the Parquet scan; the lag runs over at most one
    row per calendar month in the range.
    """
    t = load(spark, path)
    where = F.col("order_date").between(F.lit(_day(start)), F.lit(_day(end)))
    lines = t.lines("order_id").join(t.orders("order_date", where=where), "order_id")
    per = lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        money(F.sum("total_sale")).alias("total_sales")
    )
    w = Window.orderBy("year", "month")
    return per.select(
        F.col("month").cast("int"), F.col("year").cast("int"), "total_sales",
        F.lag("total_sales").over(w).alias("last_month_sale"),
    )


MONTHLY_SALES_TREND_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT year(o.order_date) AS y, month(o.order_date) AS m, sum(l.amt) AS tot
      FROM l JOIN o ON o.order_id = l.order_id
      WHERE o.order_date BETWEEN DATE '2023-08-01' AND DATE '2024-07-30' GROUP BY 1, 2)
SELECT CAST(m AS INTEGER) AS month, CAST(y AS INTEGER) AS year, CAST(tot AS DECIMAL(38,2)) AS total_sales,
       CAST(lag(tot) OVER (ORDER BY y, m) AS DECIMAL(38,2)) AS last_month_sale
FROM g
"""


def monthly_sales_current_year(spark: SparkSession, path: str, as_of: str = "2024-12-31") -> DataFrame:
    """Revenue per month (first day of the month) in the calendar year of ``as_of``."""
    t = load(spark, path)
    year = _day(as_of).year
    where = F.col("order_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    lines = t.lines("order_id").join(t.orders("order_date", where=where), "order_id")
    return lines.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        money(F.sum("total_sale")).alias("total_sales")
    )


MONTHLY_SALES_CURRENT_YEAR_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_sales
FROM l JOIN o ON o.order_id = l.order_id WHERE year(o.order_date) = 2024 GROUP BY 1
"""


def formatted_order_dates(spark: SparkSession, path: str, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Each distinct order's date as text in a Spark datetime ``pattern``."""
    t = load(spark, path)
    return t.orders("order_date").select("order_id", F.date_format("order_date", pattern).alias("order_date_text"))


FORMATTED_ORDER_DATES_SQL = """
SELECT DISTINCT order_id, strftime(order_date, '%Y-%m-%d') AS order_date_text FROM market_orders
"""


def days_to_ship(spark: SparkSession, path: str) -> DataFrame:
    """Days from order date to shipping date for every shipment whose order exists."""
    t = load(spark, path)
    joined = t.shipments("order_id", "shipping_date").join(t.orders("order_date"), "order_id")
    return joined.select("shipping_id", "order_id", days_between("shipping_date", "order_date").alias("days_to_ship"))


DAYS_TO_SHIP_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT sh.shipping_id, o.order_id, CAST(sh.shipping_date - o.order_date AS INTEGER) AS days_to_ship
FROM sh JOIN o ON o.order_id = sh.order_id
"""


def overdue_payments(spark: SparkSession, path: str, as_of: str = "2024-12-31", due_days: int = 30) -> DataFrame:
    """Orders past due (order date + ``due_days`` before ``as_of``) with no successful payment by ``as_of``.

    Cancelled orders are left out; a NULL status counts as not cancelled.
    """
    t = load(spark, path)
    day = _day(as_of)
    status = F.col("order_status")
    orders = t.orders(
        "order_date",
        where=F.col("order_date").isNotNull() & (status.isNull() | (status != "Cancelled"))
        & (F.col("order_date") < F.lit(day - dt.timedelta(days=due_days))),
    )
    paid = t.raw("payments").where(
        (F.col("payment_status") == "Payment Successed") & (F.col("payment_date") <= F.lit(day))
    ).select("order_id")
    late = orders.join(paid, "order_id", "left_anti")
    return late.select("order_id", "order_date", F.date_add("order_date", due_days).alias("due_date"))


OVERDUE_PAYMENTS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT o.order_id, o.order_date, CAST(o.order_date + INTERVAL 30 DAY AS DATE) AS due_date
FROM o
WHERE (o.order_status IS NULL OR o.order_status <> 'Cancelled') AND o.order_date IS NOT NULL
  AND CAST(o.order_date + INTERVAL 30 DAY AS DATE) < DATE '2024-12-31'
  AND NOT EXISTS (SELECT 1 FROM pay WHERE pay.order_id = o.order_id AND pay.payment_status = 'Payment Successed'
                  AND pay.payment_date <= DATE '2024-12-31')
"""


def weekend_orders(spark: SparkSession, path: str) -> DataFrame:
    """Distinct orders placed on a Saturday or Sunday."""
    t = load(spark, path)
    return t.orders("order_date", where=F.dayofweek("order_date").isin(1, 7))


WEEKEND_ORDERS_SQL = """
SELECT DISTINCT order_id, order_date FROM market_orders WHERE dayofweek(order_date) IN (0, 6)
"""


def next_day_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Distinct shipments delivered exactly one calendar day after shipping."""
    t = load(spark, path)
    where = F.datediff("delivery_date", "shipping_date") == 1
    return t.shipments("order_id", "shipping_date", "delivery_date", where=where, by_order=False)


NEXT_DAY_DELIVERIES_SQL = """
SELECT DISTINCT shipping_id, order_id, shipping_date, delivery_date FROM shipments
WHERE delivery_date - shipping_date = 1
"""


def _same(column: str, value: str) -> F.Column:
    """Whether a status is ``value``, ignoring case and outer blanks; NULL is not."""
    return F.coalesce(F.lower(F.trim(column)) == value.lower(), F.lit(False))


def reconcile_orders(spark: SparkSession, path: str) -> DataFrame:
    """Orders whose payments and shipments disagree, one row per order and issue, with the order's amount.

    Payments, shipments and lines are folded per order before they are joined,
    so several of them never multiply an order.
    """
    t = load(spark, path)
    known = F.col("order_id").isNotNull()
    paid = t.payments("order_id", "payment_status", where=known).groupBy("order_id").agg(
        F.count_if(_same("payment_status", "Payment Successed")).alias("paid"),
        F.count_if(_same("payment_status", "Refunded")).alias("refunded"))
    shipped = t.shipments("order_id", where=known).groupBy("order_id").agg(F.count("*").alias("shipped"))
    amounts = t.lines("order_id", where=known).groupBy("order_id").agg(F.sum("total_sale").alias("amount"))
    orders = t.orders("order_status").join(paid, "order_id", "left").join(shipped, "order_id", "left")
    paid, refunded, shipped = (F.coalesce(c, F.lit(0)) > 0 for c in ("paid", "refunded", "shipped"))
    issues = {
        "cancelled_not_refunded": _same("order_status", "Cancelled") & paid & ~refunded,
        "returned_not_refunded": _same("order_status", "Returned") & paid & ~refunded,
        "shipped_not_paid": shipped & ~paid & ~refunded,
        "completed_not_shipped": _same("order_status", "Completed") & ~shipped,
        "paid_twice": (F.coalesce("paid", F.lit(0)) > 1) & ~refunded,
    }
    found = orders.select("order_id", F.explode(F.array_compact(F.array(
        *[F.when(holds, issue) for issue, holds in issues.items()]))).alias("issue"))
    return found.join(amounts, "order_id", "left").select("order_id", "issue", money("amount").alias("order_amount"))


RECONCILE_ORDERS_SQL = f"""
WITH {DISTINCT_FACTS},
s AS (SELECT order_id, lower(trim(order_status)) AS status,
             (SELECT count(*) FROM pay WHERE pay.order_id = o.order_id AND lower(trim(payment_status)) = 'payment successed') AS paid,
             (SELECT count(*) FROM pay WHERE pay.order_id = o.order_id AND lower(trim(payment_status)) = 'refunded') AS refunded,
             (SELECT count(*) FROM sh WHERE sh.order_id = o.order_id) AS shipped,
             (SELECT sum(amt) FROM l WHERE l.order_id = o.order_id) AS amt FROM o)
SELECT order_id, issue, CAST(amt AS DECIMAL(38,2)) AS order_amount FROM (
  SELECT *, 'cancelled_not_refunded' AS issue FROM s WHERE status = 'cancelled' AND paid > 0 AND refunded = 0
  UNION ALL SELECT *, 'returned_not_refunded' FROM s WHERE status = 'returned' AND paid > 0 AND refunded = 0
  UNION ALL SELECT *, 'shipped_not_paid' FROM s WHERE shipped > 0 AND paid = 0 AND refunded = 0
  UNION ALL SELECT *, 'completed_not_shipped' FROM s WHERE status = 'completed' AND shipped = 0
  UNION ALL SELECT *, 'paid_twice' FROM s WHERE paid > 1 AND refunded = 0)
"""


def shipping_backlog(spark: SparkSession, path: str, as_of: str = "2024-12-31") -> DataFrame:
    """Orders placed and shipped on each day up to ``as_of``, and how many were waiting at its end.

    An order waits from its date until its first dated shipment. One without any
    shipment waits on while it is in progress, and counts nowhere otherwise, as does
    one whose shipments are all undated.
    """
    t = load(spark, path)
    last = F.lit(as_of).cast("date")
    shipped = t.raw("shipments").where("order_id is not null").groupBy("order_id").agg(
        F.min("shipping_date").alias("shipped_on"), F.lit(True).alias("has_shipment"))
    in_progress = F.lower(F.replace("order_status", F.lit(" "), F.lit(""))) == "inprogress"
    orders = t.orders("order_id", "order_date", "order_status", where=F.col("order_date") <= last).join(shipped, "order_id", "left").where(
        F.col("shipped_on").isNotNull() | (F.col("has_shipment").isNull() & in_progress))
    # Each order adds one to the day it was placed and one to the day its wait ended.
    placed = orders.select(F.col("order_date").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("shipped"))
    ended = orders.where("shipped_on is not null").select(F.greatest("order_date", "shipped_on"), F.lit(0), F.lit(1))
    per_day = placed.union(ended).where(F.col("day") <= last).groupBy("day").agg(F.sum("placed").alias("placed"), F.sum("shipped").alias("shipped"))
    # One row per calendar day: short, however many orders there are.
    days = per_day.agg(F.min("day").alias("first")).where("first is not null").select(F.explode(F.sequence("first", last)).alias("day"))
    counts = days.join(per_day, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("placed", "shipped")])
    return counts.withColumn("waiting", F.sum(F.col("placed") - F.col("shipped")).over(Window.orderBy("day")))


SHIPPING_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, order_status FROM market_orders WHERE order_date <= DATE '2024-12-31'),
s AS (SELECT order_id, min(shipping_date) AS shipped_on FROM shipments WHERE order_id IS NOT NULL GROUP BY 1),
w AS (SELECT o.order_date AS placed_on, CASE WHEN s.shipped_on IS NOT NULL THEN greatest(o.order_date, s.shipped_on) END AS ended_on
      FROM o LEFT JOIN s ON s.order_id = o.order_id
      WHERE s.shipped_on IS NOT NULL OR (s.order_id IS NULL AND lower(replace(o.order_status, ' ', '')) = 'inprogress')),
d AS (SELECT CAST(day AS DATE) AS day FROM (SELECT unnest(generate_series((SELECT min(placed_on) FROM w), DATE '2024-12-31', INTERVAL 1 DAY)) AS day))
SELECT day, (SELECT count(*) FROM w WHERE placed_on = day) AS placed, (SELECT count(*) FROM w WHERE ended_on = day) AS shipped,
       (SELECT count(*) FROM w WHERE placed_on <= day AND (ended_on IS NULL OR ended_on > day)) AS waiting
FROM d
"""
