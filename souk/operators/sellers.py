"""Seller reports: revenue, performance, activity, catalogue reach.

Sellers are skewed (a few sell most orders), so revenue is first summed per
``seller_id`` with partial aggregation and only then joined to seller names;
the name table never meets raw order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.expressions import as_date, money, ratio_half_up
from souk.functions.ranking import rank_within_groups
from souk.operators.common import DISTINCT_FACTS, order_lines, sql_ratio
from souk.tables import load


def _seller_lines(spark: SparkSession, path: str, *order_columns: str) -> DataFrame:
    """Distinct lines joined to their order, with the order's seller_id (non-NULL)."""
    t = load(spark, path)
    return order_lines(t, "seller_id", *order_columns).where(F.col("seller_id").isNotNull())


def top_seller_performance(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """For the ``n`` top sellers by revenue: completed, cancelled and finished order counts.

    Revenue groups every order (lines optional) by the seller row it matches;
    unknown or NULL sellers form one NULL group, and a group with no line
    amount has NULL revenue, which ranks first. Only the ``n`` chosen ids (a
    bounded table) are broadcast back to the orders for counting.
    """
    t = load(spark, path)
    per_order = t.lines("order_id").groupBy("order_id").agg(F.sum("total_sale").alias("amount"))
    per_id = (
        t.orders("seller_id").join(per_order, "order_id", "left")
        .groupBy("seller_id").agg(F.sum("amount").alias("revenue"))
    )
    sellers = t.sellers.select(F.col("seller_id").alias("matched_id"))
    matched = per_id.join(sellers, per_id["seller_id"] == sellers["matched_id"], "left")
    per_seller = matched.groupBy("matched_id").agg(F.sum("revenue").alias("revenue"))
    top = (
        per_seller.orderBy(F.col("revenue").desc_nulls_first(), F.col("matched_id").asc_nulls_last())
        .limit(n).where(F.col("matched_id").isNotNull()).select(F.col("matched_id").alias("seller_id"))
    )
    counted = (
        t.orders("seller_id", "order_status")
        .where(F.col("order_status").isNotNull() & ~F.col("order_status").isin("Inprogress", "Returned"))
        .join(F.broadcast(top), "seller_id")
        .groupBy("seller_id")
        .agg(
            F.count_if(F.col("order_status") == "Completed").alias("completed_orders"),
            F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_orders"),
            F.count(F.lit(1)).alias("total_orders"),
        )
    )
    return counted.join(t.sellers, "seller_id").select(
        "seller_id",
        "seller_name",
        F.col("completed_orders").cast("bigint"),
        F.col("cancelled_orders").cast("bigint"),
        F.col("total_orders").cast("bigint"),
        ratio_half_up("completed_orders", "total_orders", num_scale=0, den_scale=0, times=100).alias(
            "successful_order_percentage"
        ),
    )


TOP_SELLER_PERFORMANCE_SQL = f"""
WITH {DISTINCT_FACTS},
rev AS (SELECT s.seller_id, sum(l.amt) AS rev FROM o LEFT JOIN l ON l.order_id = o.order_id
        LEFT JOIN sellers s ON s.seller_id = o.seller_id GROUP BY s.seller_id),
top AS (SELECT seller_id FROM rev ORDER BY rev DESC NULLS FIRST, seller_id ASC NULLS LAST LIMIT 5),
cnt AS (SELECT o.seller_id, count(*) FILTER (WHERE order_status = 'Completed') AS c,
               count(*) FILTER (WHERE order_status = 'Cancelled') AS x, count(*) AS n
        FROM o WHERE o.seller_id IN (SELECT seller_id FROM top WHERE seller_id IS NOT NULL)
          AND order_status IS NOT NULL AND order_status NOT IN ('Inprogress', 'Returned') GROUP BY 1)
SELECT cnt.seller_id, s.seller_name, CAST(c AS BIGINT) AS completed_orders, CAST(x AS BIGINT) AS cancelled_orders,
       CAST(n AS BIGINT) AS total_orders, {sql_ratio('c', 'n', 0, 0, 100)} AS successful_order_percentage
FROM cnt JOIN sellers s ON s.seller_id = cnt.seller_id
"""


def inactive_sellers(spark: SparkSession, path: str, as_of: str = "2024-12-31", months: int = 6,
                     include_never_sold: bool = False) -> DataFrame:
    """Sellers with past sales but no order on or after ``as_of`` minus ``months`` months.

    ``include_never_sold`` also lists sellers with no sale at all (NULL date, 0 total).
    """
    t = load(spark, path)
    cutoff = F.add_months(as_date(as_of), -months)
    recent = (
        t.raw("market_orders").select("seller_id", "order_date")
        .where(F.col("seller_id").isNotNull() & (F.col("order_date") >= cutoff))
        .select("seller_id").distinct()
    )
    sold = _seller_lines(spark, path, "order_date").groupBy("seller_id").agg(
        F.max("order_date").alias("last_sale_date"), F.sum("total_sale").alias("total")
    )
    how = "left" if include_never_sold else "inner"
    out = t.sellers.join(sold, "seller_id", how).join(recent, "seller_id", "left_anti")
    return out.select(
        "seller_id", "seller_name", "last_sale_date", money(F.coalesce(F.col("total"), F.lit(0))).alias("total_sale")
    )


INACTIVE_SELLERS_SQL = f"""
WITH {DISTINCT_FACTS},
sold AS (SELECT o.seller_id, max(o.order_date) AS d, sum(l.amt) AS tot FROM o JOIN l ON l.order_id = o.order_id
         GROUP BY 1)
SELECT s.seller_id, s.seller_name, sold.d AS last_sale_date, CAST(coalesce(sold.tot, 0) AS DECIMAL(38,2)) AS total_sale
FROM sellers s JOIN sold ON sold.seller_id = s.seller_id
WHERE s.seller_id NOT IN (SELECT seller_id FROM market_orders
                          WHERE seller_id IS NOT NULL
                            AND order_date >= CAST(DATE '2024-12-31' - INTERVAL 6 MONTH AS DATE))
"""


def products_by_seller_origin(spark: SparkSession, path: str, origin: str = "USA") -> DataFrame:
    """Distinct (seller_name, product_name) pairs sold by sellers whose origin is exactly ``origin``.

    Distinct (seller, product) id pairs are formed first, so names are joined
    to a table no larger than the pairs actually sold.
    """
    t = load(spark, path)
    sellers = t.sellers.where(F.col("origin") == origin).select("seller_id", "seller_name")
    orders = t.raw("market_orders").select("order_id", "seller_id").join(sellers.select("seller_id"), "seller_id",
                                                                          "left_semi")
    pairs = t.raw("order_items").select("order_id", "product_id").join(orders, "order_id").select(
        "seller_id", "product_id"
    ).distinct()
    named = pairs.join(sellers, "seller_id").join(t.products.select("product_id", "product_name"), "product_id")
    return named.select("seller_name", "product_name").distinct()


PRODUCTS_BY_SELLER_ORIGIN_SQL = """
SELECT DISTINCT s.seller_name, p.product_name
FROM sellers s JOIN market_orders o ON o.seller_id = s.seller_id JOIN order_items l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
WHERE s.origin = 'USA'
"""

_CHAIN_COLUMNS = [
    "seller_id", "seller_name", "origin", "order_id", "order_date", "customer_id", "order_status",
    "order_item_id", "product_id", "quantity", "price_per_unit", "product_name", "price", "cogs", "category_id",
]


def unmatched_seller_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the seller-order-line-product outer chain that the inner chain lacks.

    That difference is exactly: sellers without orders, orders (of existing
    sellers) without lines, and their lines whose product is unknown or NULL.
    Each part is an anti join, so neither chain is ever materialised.
    """
    t = load(spark, path)
    sellers = t.sellers
    orders = t.orders("order_date", "customer_id", "seller_id", "order_status")
    lines = t.lines("order_id", "product_id", "quantity", "price_per_unit", amount=False)

    def pad(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in _CHAIN_COLUMNS])

    no_orders = sellers.join(t.raw("market_orders").select("seller_id").distinct(), "seller_id", "left_anti")
    seller_orders = orders.join(sellers, "seller_id")
    no_lines = seller_orders.join(t.raw("order_items").select("order_id").distinct(), "order_id", "left_anti")
    orphan_lines = (
        lines.join(t.products.select("product_id"), "product_id", "left_anti").join(seller_orders, "order_id")
    )
    typed = pad(seller_orders.join(lines, "order_id").join(t.products, "product_id")).schema
    parts = [pad(no_orders), pad(no_lines), pad(orphan_lines)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*[F.col(f.name).cast(f.dataType) for f in typed.fields])


UNMATCHED_SELLER_ROWS_SQL = f"""
WITH {DISTINCT_FACTS},
lc AS (SELECT s.seller_id, s.seller_name, s.origin, o.order_id, o.order_date, o.customer_id, o.order_status,
              l.order_item_id, l.product_id, l.quantity, l.price_per_unit, p.product_name, p.price, p.cogs,
              p.category_id
       FROM sellers s LEFT JOIN o ON o.seller_id = s.seller_id LEFT JOIN l ON l.order_id = o.order_id
       LEFT JOIN products p ON p.product_id = l.product_id),
ic AS (SELECT s.seller_id, s.seller_name, s.origin, o.order_id, o.order_date, o.customer_id, o.order_status,
              l.order_item_id, l.product_id, l.quantity, l.price_per_unit, p.product_name, p.price, p.cogs,
              p.category_id
       FROM sellers s JOIN o ON o.seller_id = s.seller_id JOIN l ON l.order_id = o.order_id
       JOIN products p ON p.product_id = l.product_id)
SELECT * FROM lc EXCEPT SELECT * FROM ic
"""


def category_seller_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Every (category, seller) combination, for a category-by-seller grid.

    The result is the product of the two tables by definition. No broadcast
    hint: Spark broadcasts the smaller side only when its measured size is
    under the broadcast threshold and otherwise falls back to a partitioned
    product.
    """
    t = load(spark, path)
    return t.categories.crossJoin(t.sellers.select("seller_id", "seller_name")).select(
        "category_id", "category_name", "seller_id", "seller_name"
    )


CATEGORY_SELLER_PAIRS_SQL = """
SELECT k.category_id, k.category_name, s.seller_id, s.seller_name FROM categories k CROSS JOIN sellers s
"""


def seller_revenue(spark: SparkSession, path: str, status: str = "Completed") -> DataFrame:
    """Revenue per seller name from orders whose status is exactly ``status``."""
    t = load(spark, path)
    per_id = (
        order_lines(t, "seller_id", "order_status")
        .where(F.col("order_status") == status)
        .groupBy("seller_id").agg(F.sum("total_sale").alias("revenue"))
    )
    per_name = per_id.join(t.sellers, "seller_id").groupBy("seller_name").agg(
        money(F.sum("revenue")).alias("total_revenue")
    )
    return per_name


SELLER_REVENUE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT s.seller_name, CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_revenue
FROM o JOIN sellers s ON s.seller_id = o.seller_id JOIN l ON l.order_id = o.order_id
WHERE o.order_status = 'Completed' GROUP BY 1
"""


def high_volume_sellers(spark: SparkSession, path: str, more_than: int = 500, units: bool = False) -> DataFrame:
    """Sellers with more than ``more_than`` order lines (or units, with ``units=True``), busiest first."""
    t = load(spark, path)
    measure = F.sum("quantity") if units else F.count(F.lit(1))
    per_id = _seller_lines(spark, path).groupBy("seller_id").agg(measure.alias("total_units_sold"))
    out = per_id.where(F.col("total_units_sold") > more_than).join(t.sellers, "seller_id")
    return out.select("seller_id", "seller_name", F.col("total_units_sold").cast("bigint")).orderBy(
        F.col("total_units_sold").desc(), F.col("seller_id")
    )


HIGH_VOLUME_SELLERS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT s.seller_id, s.seller_name, CAST(count(*) AS BIGINT) AS total_units_sold
FROM sellers s JOIN o ON o.seller_id = s.seller_id JOIN l ON l.order_id = o.order_id
GROUP BY 1, 2 HAVING count(*) > 500
"""


def seller_category_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per (category_name, seller_name), ranked within the category (gaps after ties)."""
    t = load(spark, path)
    per_pair = (
        _seller_lines(spark, path).groupBy("seller_id", "product_id")
        .agg(F.sum("total_sale").alias("revenue"))
    )
    named = (
        per_pair.join(t.products.select("product_id", "category_id"), "product_id")
        .join(t.categories, "category_id")
        .join(t.sellers.select("seller_id", "seller_name"), "seller_id")
        .groupBy("category_name", "seller_name").agg(money(F.sum("revenue")).alias("total_revenue"))
    )
    ranked = rank_within_groups(named, ["category_name"], ["total_revenue"],
                                [F.col("total_revenue").desc_nulls_first()], "revenue_rank")
    return ranked.select("category_name", "seller_name", "total_revenue", F.col("revenue_rank").cast("bigint"))


SELLER_CATEGORY_REVENUE_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT k.category_name, s.seller_name, sum(l.amt) AS rev
      FROM o JOIN sellers s ON s.seller_id = o.seller_id JOIN l ON l.order_id = o.order_id
      JOIN products p ON p.product_id = l.product_id JOIN categories k ON k.category_id = p.category_id
      GROUP BY 1, 2)
SELECT category_name, seller_name, CAST(rev AS DECIMAL(38,2)) AS total_revenue,
       CAST(rank() OVER (PARTITION BY category_name ORDER BY rev DESC NULLS FIRST) AS BIGINT) AS revenue_rank
FROM g
"""


def sellers_of_brand(spark: SparkSession, path: str, keyword: str = "Arvelo") -> DataFrame:
    """Sellers with an order line of a product whose name contains ``keyword`` (case-sensitive)."""
    t = load(spark, path)
    products = t.products.where(F.col("product_name").contains(keyword)).select("product_id")
    order_ids = t.raw("order_items").select("order_id", "product_id").join(products, "product_id", "left_semi")
    seller_ids = (
        t.raw("market_orders").select("order_id", "seller_id")
        .join(order_ids.select("order_id").distinct(), "order_id", "left_semi")
        .select("seller_id").distinct()
    )
    return t.sellers.join(seller_ids, "seller_id", "left_semi").select("seller_id", "seller_name")


SELLERS_OF_BRAND_SQL = """
SELECT s.seller_id, s.seller_name FROM sellers s
WHERE s.seller_id IN (SELECT o.seller_id FROM market_orders o JOIN order_items l ON l.order_id = o.order_id
                      JOIN products p ON p.product_id = l.product_id
                      WHERE contains(p.product_name, 'Arvelo'))
"""


def premium_sellers(spark: SparkSession, path: str, above: float = 300) -> DataFrame:
    """Sellers whose mean unit price over their order lines is strictly above ``above``.

    The threshold test compares exact sums (sum > above x count); the reported
    mean is a double.
    """
    t = load(spark, path)
    per_id = _seller_lines(spark, path).groupBy("seller_id").agg(
        F.sum("price_per_unit").alias("price_sum"), F.count("price_per_unit").alias("price_count")
    )
    kept = per_id.where(F.col("price_sum") > F.lit(above).cast("decimal(20,2)") * F.col("price_count"))
    return kept.join(t.sellers, "seller_id").select(
        "seller_id", "seller_name",
        (F.col("price_sum").cast("double") / F.col("price_count")).alias("avg_selling_price"),
    )


PREMIUM_SELLERS_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT o.seller_id, sum(l.price_per_unit) AS ps, count(l.price_per_unit) AS pc
      FROM o JOIN l ON l.order_id = o.order_id GROUP BY 1)
SELECT s.seller_id, s.seller_name, CAST(g.ps AS DOUBLE) / g.pc AS avg_selling_price
FROM g JOIN sellers s ON s.seller_id = g.seller_id WHERE g.ps > 300 * g.pc
"""


def seller_yearly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per seller and calendar year; the name is NULL for an unknown seller id."""
    t = load(spark, path)
    per = (
        _seller_lines(spark, path, "order_date").where(F.col("order_date").isNotNull())
        .groupBy("seller_id", F.year("order_date").alias("year"))
        .agg(money(F.sum("total_sale")).alias("total_revenue"))
    )
    return per.join(t.sellers.select("seller_id", "seller_name"), "seller_id", "left").select(
        "seller_id", "seller_name", F.col("year").cast("int"), "total_revenue"
    )


SELLER_YEARLY_REVENUE_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT o.seller_id, s.seller_name, CAST(year(o.order_date) AS INTEGER) AS year,
       CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_revenue
FROM o JOIN l ON l.order_id = o.order_id LEFT JOIN sellers s ON s.seller_id = o.seller_id
WHERE o.seller_id IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2, 3
"""


def seller_cumulative_sales(spark: SparkSession, path: str) -> DataFrame:
    """Each seller's revenue per day and cumulative revenue up to and including that day.

    Lines are first folded to one row per seller and day, so the running sum
    runs over at most one row per calendar day of a seller, however skewed the
    sellers are.
    """
    daily = (
        _seller_lines(spark, path, "order_date").where(F.col("order_date").isNotNull())
        .groupBy("seller_id", "order_date").agg(money(F.sum("total_sale")).alias("daily_sales"))
    )
    w = Window.partitionBy("seller_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_sales", money(F.sum("daily_sales").over(w)))


SELLER_CUMULATIVE_SALES_SQL = f"""
WITH {DISTINCT_FACTS},
d AS (SELECT o.seller_id, o.order_date, sum(l.amt) AS amt FROM o JOIN l ON l.order_id = o.order_id
      WHERE o.seller_id IS NOT NULL AND o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, order_date, CAST(amt AS DECIMAL(38,2)) AS daily_sales,
       CAST(sum(amt) OVER (PARTITION BY seller_id ORDER BY order_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_sales
FROM d
"""
