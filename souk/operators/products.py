"""Product and catalogue reports: best sellers, margins, returns, categories, prices, stock.

Line-level work is folded per ``product_id`` first (partial aggregation
absorbs a product holding a large share of all lines); product and category
names are joined to those per-product rows afterwards. Scalars such as a
maximum price are one-row aggregates joined back by broadcast, a bound that
never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.expressions import money, ratio_half_up
from souk.functions.ranking import dense_rank_global, rank_within_groups, row_number_global
from souk.operators.common import DISTINCT_FACTS, order_lines, sql_ratio
from souk.session import spread
from souk.tables import RetailTables, load

# Parts that a product's order lines are split into where each of them meets the product.
PRODUCT_PARTS = 16


def _product_sales(spark: SparkSession, path: str) -> DataFrame:
    """Per line product_id (NULL included): units, and revenue over lines with an amount."""
    t = load(spark, path)
    return t.lines("product_id").groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("total_sale").alias("revenue"),
        F.sum(F.when(F.col("total_sale").isNotNull(), F.col("quantity"))).alias("units_with_amount"),
    )


def top_selling_products(spark: SparkSession, path: str, n: int = 10) -> DataFrame:
    """The ``n`` products (by line product id) with the highest sales, with units sold."""
    t = load(spark, path)
    per = _product_sales(spark, path).join(t.products.select("product_id", "product_name"), "product_id", "left")
    out = per.select(
        "product_id", "product_name", F.col("units").cast("bigint").alias("total_quantity"),
        money("revenue").alias("total_sales"),
    )
    return out.orderBy(F.col("total_sales").desc_nulls_first(), F.col("product_id").asc_nulls_last()).limit(n)


TOP_SELLING_PRODUCTS_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT l.product_id, p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_sales
FROM l LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id, p.product_name
ORDER BY total_sales DESC NULLS FIRST, l.product_id ASC NULLS LAST LIMIT 10
"""


def revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per category and its percent of all line revenue (unmatched lines form a NULL group).

    The share divides by a total over the grouped rows (one per category),
    not by a second scan of the lines.
    """
    t = load(spark, path)
    per_product = _product_sales(spark, path).select("product_id", "revenue")
    cats = t.categories.select(F.col("category_id").alias("cat_id"), "category_name")
    joined = (
        per_product.join(t.products.select("product_id", "category_id"), "product_id", "left")
        .join(cats, F.col("category_id") == F.col("cat_id"), "left")
    )
    per_cat = joined.groupBy(F.col("cat_id").alias("category_id"), "category_name").agg(
        F.sum("revenue").alias("total")
    )
    grand = F.sum("total").over(Window.partitionBy())
    return per_cat.select(
        "category_id", "category_name", money("total").alias("total_sales"),
        ratio_half_up(F.col("total"), grand, times=100).alias("percentage"),
    )


REVENUE_BY_CATEGORY_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT k.category_id, k.category_name, sum(l.amt) AS tot
      FROM l LEFT JOIN products p ON p.product_id = l.product_id
      LEFT JOIN categories k ON k.category_id = p.category_id GROUP BY 1, 2),
a AS (SELECT sum(amt) AS allrev FROM l)
SELECT g.category_id, g.category_name, CAST(g.tot AS DECIMAL(38,2)) AS total_sales,
       {sql_ratio('g.tot', 'a.allrev', 2, 2, 100)} AS percentage
FROM g, a
"""


def category_lines(t: RetailTables) -> DataFrame:
    """Order lines of catalogue products with their customer and category.

    The products are spread over all shuffle partitions, and the lines go where they are: no task gets more lines as
    the tables grow. Each product is given to every part of its lines, so that a best seller does not fill one task.
    """
    parts = F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1)).cast("array<bigint>")
    products = t.products.select("product_id", "category_id", F.explode(parts).alias("part"))
    lines = order_lines(t, "customer_id").withColumn("part", F.pmod(F.xxhash64("order_id"), F.lit(PRODUCT_PARTS)))
    return lines.join(spread(products, "product_id", "part"), ["product_id", "part"]).select("customer_id", "category_id", "total_sale")


def least_selling_category_by_state(spark: SparkSession, path: str) -> DataFrame:
    """In each customer state, the category name(s) with the lowest revenue, ties kept."""
    t = load(spark, path)
    # A customer buys in few categories: folding by category leaves far fewer rows than by product.
    per_pair = category_lines(t).groupBy("customer_id", "category_id").agg(F.sum("total_sale").alias("revenue"))
    named = (
        per_pair.join(t.customers.select("customer_id", "state"), "customer_id")
        .join(t.categories, "category_id")
        .groupBy("state", "category_name").agg(money(F.sum("revenue")).alias("total_sale"))
    )
    w = Window.partitionBy("state").orderBy(F.col("total_sale").asc_nulls_last())
    return named.withColumn("rank", F.rank().over(w).cast("bigint")).where(F.col("rank") == 1)


LEAST_SELLING_CATEGORY_BY_STATE_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT c.state, k.category_name, sum(l.amt) AS tot
      FROM l JOIN o ON o.order_id = l.order_id JOIN customers c ON c.customer_id = o.customer_id
      JOIN products p ON p.product_id = l.product_id JOIN categories k ON k.category_id = p.category_id
      GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY state ORDER BY tot ASC NULLS LAST) AS rk FROM g)
SELECT state, category_name, CAST(tot AS DECIMAL(38,2)) AS total_sale, CAST(rk AS BIGINT) AS rank
FROM r WHERE rk = 1
"""


def product_profit_margin(spark: SparkSession, path: str) -> DataFrame:
    """Profit margin percent of every sold catalogue product, densely ranked (NULL first).

    Cost is per product, so per-product sums of amount and units suffice:
    sum(amount - quantity x cogs) = sum(amount) - cogs x sum(quantity) over the
    lines that have an amount. Whole cents are divided: they are exact as
    doubles, so equal margins give equal quotients and share a rank.
    """
    t = load(spark, path)
    per = _product_sales(spark, path).join(t.products, "product_id")
    profit = F.col("revenue") - F.col("cogs") * F.col("units_with_amount")
    margin = F.when(
        F.col("revenue") != 0,
        (profit * 100).cast("decimal(38,0)").cast("double") / (F.col("revenue") * 100).cast("decimal(38,0)").cast("double") * 100.0,
    )
    out = per.select("product_id", "product_name", margin.alias("profit_margin"))
    ranked = dense_rank_global(out, ["profit_margin"], [F.col("profit_margin").desc_nulls_first()], "profit_rank")
    return ranked.select("product_id", "product_name", "profit_margin", F.col("profit_rank").cast("bigint"))


PRODUCT_PROFIT_MARGIN_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT p.product_id, p.product_name, sum(l.amt - CAST(l.quantity AS DECIMAL(18,0)) * p.cogs) AS profit,
             sum(l.amt) AS rev
      FROM l JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2),
m AS (SELECT product_id, product_name,
             CASE WHEN rev <> 0 THEN CAST(CAST(profit * 100 AS HUGEINT) AS DOUBLE) / CAST(CAST(rev * 100 AS HUGEINT) AS DOUBLE)
                                     * CAST(100 AS DOUBLE) END AS profit_margin
      FROM g)
SELECT product_id, product_name, profit_margin,
       CAST(dense_rank() OVER (ORDER BY profit_margin DESC NULLS FIRST) AS BIGINT) AS profit_rank
FROM m
"""


def most_returned_products(spark: SparkSession, path: str, n: int = 10, by: str = "rate") -> DataFrame:
    """The ``n`` products with the highest percent of lines on orders with status 'Returned'.

    ``by="units"`` ranks by the number of returned lines instead and reports
    the rate over units (returned units / all units).
    """
    t = load(spark, path)
    returned = F.col("order_status") == "Returned"
    per = order_lines(t, "order_status").groupBy("product_id").agg(
        F.count_if(returned).alias("returned"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(returned, F.col("quantity"))).alias("returned_units"), F.sum("quantity").alias("units"),
    )
    named = per.join(t.products.select("product_id", "product_name"), "product_id")
    if by == "units":
        rate = ratio_half_up(F.coalesce(F.col("returned_units"), F.lit(0)), "units", num_scale=0, den_scale=0,
                             times=100)
        order = [F.col("returned").desc(), F.col("product_id").asc()]
    else:
        rate = ratio_half_up("returned", "lines", num_scale=0, den_scale=0, times=100)
        order = [F.col("return_rate").desc_nulls_first(), F.col("product_id").asc()]
    out = named.select("product_id", "product_name", rate.alias("return_rate"), "returned")
    return out.orderBy(*order).limit(n).drop("returned")


MOST_RETURNED_PRODUCTS_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT p.product_id, p.product_name, count(*) FILTER (WHERE o.order_status = 'Returned') AS r, count(*) AS n
      FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT product_id, product_name, {sql_ratio('r', 'n', 0, 0, 100)} AS return_rate
FROM g ORDER BY return_rate DESC NULLS FIRST, product_id LIMIT 10
"""


def revenue_decline(spark: SparkSession, path: str, base_year: int = 2022, year: int = 2023,
                    n: int | None = 10) -> DataFrame:
    """Per product: revenue in ``base_year`` and ``year`` and the percent change; the ``n`` lowest."""
    t = load(spark, path)
    y = F.year("order_date")
    per = order_lines(t, "order_date").groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(y == base_year, F.col("total_sale"))), F.lit(0)).alias("base"),
        F.coalesce(F.sum(F.when(y == year, F.col("total_sale"))), F.lit(0)).alias("later"),
    )
    named = per.join(t.products.select("product_id", "product_name", "category_id"), "product_id").join(
        t.categories, "category_id"
    )
    out = named.select(
        "product_id", "product_name", "category_name",
        money("base").alias(f"total_sale_{base_year}"), money("later").alias(f"total_sale_{year}"),
        ratio_half_up(F.col("later") - F.col("base"), F.col("base"), times=100).alias("ratio"),
    )
    if n is not None:
        out = out.orderBy(F.col("ratio").asc_nulls_last(), F.col("product_id").asc()).limit(n)
    return out


REVENUE_DECLINE_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT p.product_id, p.product_name, k.category_name,
             coalesce(sum(l.amt) FILTER (WHERE year(o.order_date) = 2022), 0) AS b,
             coalesce(sum(l.amt) FILTER (WHERE year(o.order_date) = 2023), 0) AS y
      FROM l JOIN products p ON p.product_id = l.product_id JOIN categories k ON k.category_id = p.category_id
      JOIN o ON o.order_id = l.order_id GROUP BY 1, 2, 3)
SELECT product_id, product_name, category_name, CAST(b AS DECIMAL(38,2)) AS total_sale_2022,
       CAST(y AS DECIMAL(38,2)) AS total_sale_2023, {sql_ratio('y - b', 'b', 2, 2, 100)} AS ratio
FROM g ORDER BY ratio ASC NULLS LAST, product_id LIMIT 10
"""


def low_stock_alerts(spark: SparkSession, path: str, below: int = 10) -> DataFrame:
    """Inventory rows with stock strictly under ``below``, per warehouse, for known products."""
    t = load(spark, path)
    low = t.inventory.where(F.col("stock") < below)
    return low.join(t.products.select("product_id", "product_name"), "product_id").select(
        "inventory_id", "product_name", F.col("stock").alias("current_stock"), "last_stock_date", "warehouse_id"
    )


LOW_STOCK_ALERTS_SQL = """
SELECT i.inventory_id, p.product_name, i.stock AS current_stock, i.last_stock_date, i.warehouse_id
FROM inventory i JOIN products p ON p.product_id = i.product_id WHERE i.stock < 10
"""


def product_names(spark: SparkSession, path: str) -> DataFrame:
    """Every catalogue product's id and name."""
    return load(spark, path).products.select("product_id", "product_name")


PRODUCT_NAMES_SQL = "SELECT product_id, product_name FROM products"


def average_product_price(spark: SparkSession, path: str) -> DataFrame:
    """Mean list price of the catalogue, rounded half up; products without a price are left out."""
    priced = load(spark, path).products.where(F.col("price").isNotNull())
    total = priced.agg(F.sum("price").alias("total"), F.count("*").alias("products"))
    return total.select(ratio_half_up("total", "products", den_scale=0).alias("avg_price"))


AVERAGE_PRODUCT_PRICE_SQL = """
WITH s AS (SELECT CAST(sum(price) * 100 AS HUGEINT) AS cents, count(price) AS n FROM products)
SELECT CAST(CAST(CASE WHEN n > 0 THEN (2 * cents + n) // (2 * n) END AS DECIMAL(36,0)) / 100 AS DECIMAL(38,2)) AS avg_price FROM s
"""


def products_above_price(spark: SparkSession, path: str, price: float = 100) -> DataFrame:
    """Products whose list price is strictly above ``price``; the filter reaches the Parquet scan."""
    products = load(spark, path).products
    return products.where(F.col("price") > F.lit(price)).select("product_id", "product_name", "price")


PRODUCTS_ABOVE_PRICE_SQL = "SELECT product_id, product_name, price FROM products WHERE price > 100"


def products_per_category(spark: SparkSession, path: str, sold_only: bool = False) -> DataFrame:
    """Number of distinct catalogue products per category name (only sold ones with ``sold_only``)."""
    t = load(spark, path)
    products = t.products.select("product_id", "category_id")
    if sold_only:
        products = products.join(t.raw("order_items").select("product_id").distinct(), "product_id", "left_semi")
    return products.join(t.categories, "category_id").groupBy(F.col("category_name").alias("category")).agg(
        F.count_distinct("product_id").cast("bigint").alias("number_of_products")
    )


PRODUCTS_PER_CATEGORY_SQL = """
SELECT k.category_name AS category, CAST(count(DISTINCT p.product_id) AS BIGINT) AS number_of_products
FROM products p JOIN categories k ON k.category_id = p.category_id GROUP BY 1
"""


def _category_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    per_product = _product_sales(spark, path).select("product_id", "revenue")
    return (
        per_product.join(t.products.select("product_id", "category_id"), "product_id")
        .join(t.categories, "category_id")
        .groupBy("category_name").agg(money(F.sum("revenue")).alias("total_revenue"))
    )


def top_category(spark: SparkSession, path: str) -> DataFrame:
    """The one category name with the highest line revenue (lowest name wins a tie)."""
    return _category_revenue(spark, path).orderBy(
        F.col("total_revenue").desc_nulls_first(), F.col("category_name").asc_nulls_last()
    ).limit(1)


TOP_CATEGORY_SQL = f"""
WITH {DISTINCT_FACTS}
SELECT k.category_name, CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_revenue
FROM l JOIN products p ON p.product_id = l.product_id JOIN categories k ON k.category_id = p.category_id
GROUP BY 1 ORDER BY total_revenue DESC NULLS FIRST, category_name ASC NULLS LAST LIMIT 1
"""


def highest_priced_products(spark: SparkSession, path: str) -> DataFrame:
    """Every product at the maximum list price."""
    products = load(spark, path).products
    top = products.agg(F.max("price").alias("top_price"))
    return products.join(F.broadcast(top), F.col("price") == F.col("top_price")).select(
        "product_id", "product_name", "price"
    )


HIGHEST_PRICED_PRODUCTS_SQL = """
SELECT product_id, product_name, price FROM products WHERE price = (SELECT max(price) FROM products)
"""


def products_above_category_average(spark: SparkSession, path: str) -> DataFrame:
    """Products priced strictly above the mean price of their category id (exact comparison)."""
    t = load(spark, path)
    products = t.products.where(F.col("category_id").isNotNull() & F.col("price").isNotNull())
    means = products.groupBy("category_id").agg(F.sum("price").alias("s"), F.count("price").alias("c"))
    above = products.join(means, "category_id").where(F.col("price") * F.col("c") > F.col("s"))
    return above.join(t.categories, "category_id", "left").select(
        "product_id", "product_name", "price", "category_name"
    )


PRODUCTS_ABOVE_CATEGORY_AVERAGE_SQL = """
WITH m AS (SELECT category_id, sum(price) AS s, count(price) AS c FROM products
           WHERE category_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, p.product_name, p.price, k.category_name
FROM products p JOIN m ON m.category_id = p.category_id LEFT JOIN categories k ON k.category_id = p.category_id
WHERE p.price * m.c > m.s
"""


def product_order_counts(spark: SparkSession, path: str) -> DataFrame:
    """Every catalogue product with the number of distinct existing orders that include it."""
    t = load(spark, path)
    existing = t.raw("market_orders").select("order_id").distinct()
    pairs = t.raw("order_items").select("order_id", "product_id").join(existing, "order_id", "left_semi")
    counts = pairs.groupBy("product_id").agg(F.count_distinct("order_id").alias("n"))
    return t.products.select("product_id", "product_name").join(counts, "product_id", "left").select(
        "product_id", "product_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("order_count")
    )


PRODUCT_ORDER_COUNTS_SQL = """
SELECT p.product_id, p.product_name,
       CAST(count(DISTINCT l.order_id) FILTER (WHERE l.order_id IN (SELECT order_id FROM market_orders))
            AS BIGINT) AS order_count
FROM products p LEFT JOIN order_items l ON l.product_id = p.product_id GROUP BY 1, 2
"""


def out_of_stock_products(spark: SparkSession, path: str) -> DataFrame:
    """Products with at least one inventory row at exactly zero stock."""
    t = load(spark, path)
    empty = t.inventory.where(F.col("stock") == 0).select("product_id")
    return t.products.join(empty, "product_id", "left_semi").select("product_id", "product_name")


OUT_OF_STOCK_PRODUCTS_SQL = """
SELECT product_id, product_name FROM products
WHERE product_id IN (SELECT product_id FROM inventory WHERE stock = 0)
"""


def top_revenue_product(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue product(s) whose total line revenue equals the maximum."""
    t = load(spark, path)
    per = _product_sales(spark, path).join(t.products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", money("revenue").alias("total_revenue")
    )
    top = per.agg(F.max("total_revenue").alias("top"))
    return per.join(F.broadcast(top), F.col("total_revenue") == F.col("top")).drop("top")


TOP_REVENUE_PRODUCT_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT p.product_id, p.product_name, CAST(sum(l.amt) AS DECIMAL(38,2)) AS total_revenue
      FROM l JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT * FROM g WHERE total_revenue = (SELECT max(total_revenue) FROM g)
"""


def product_rank_in_category(spark: SparkSession, path: str) -> DataFrame:
    """Sold catalogue products ranked by revenue within their category id (NULL revenue last)."""
    t = load(spark, path)
    per = _product_sales(spark, path).join(t.products.select("product_id", "product_name", "category_id"),
                                           "product_id")
    ranked = rank_within_groups(per, ["category_id"], ["revenue"], [F.col("revenue").desc_nulls_last()], "sales_rank")
    return ranked.join(t.categories, "category_id", "left").select(
        "category_id", "category_name", "product_id", "product_name", money("revenue").alias("total_sales"),
        F.col("sales_rank").cast("bigint"),
    )


PRODUCT_RANK_IN_CATEGORY_SQL = f"""
WITH {DISTINCT_FACTS},
g AS (SELECT p.category_id, p.product_id, p.product_name, sum(l.amt) AS rev
      FROM l JOIN products p ON p.product_id = l.product_id GROUP BY 1, 2, 3)
SELECT g.category_id, k.category_name, g.product_id, g.product_name, CAST(g.rev AS DECIMAL(38,2)) AS total_sales,
       CAST(rank() OVER (PARTITION BY g.category_id ORDER BY g.rev DESC NULLS LAST) AS BIGINT) AS sales_rank
FROM g LEFT JOIN categories k ON k.category_id = g.category_id
"""


def product_price_row_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Every product numbered 1..N by price (highest first, NULL last), then product id."""
    products = load(spark, path).products.select("product_id", "product_name", "price")
    numbered = row_number_global(
        products, [F.col("price").desc_nulls_last(), F.col("product_id").asc()], "row_num"
    )
    return numbered.select("product_id", "product_name", "price", F.col("row_num").cast("bigint"))


PRODUCT_PRICE_ROW_NUMBERS_SQL = """
SELECT product_id, product_name, price,
       CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) AS BIGINT) AS row_num
FROM products
"""


def _price_neighbours(spark: SparkSession, path: str, higher: bool) -> DataFrame:
    """Each priced product with the next price level above (or below) in its category.

    Distinct (category, price) levels are numbered over the whole catalogue in
    (category, price) order; a level's neighbour is the level numbered one
    more (or less) in the same category, found by an equi-join, so no window
    holds a whole category.
    """
    products = load(spark, path).products.where(F.col("price").isNotNull() & F.col("category_id").isNotNull())
    levels = products.groupBy("category_id", "price").agg(F.min("product_id").alias("first_id"))
    numbered = row_number_global(levels, [F.col("category_id").asc(), F.col("price").asc()], "pos")
    step = 1 if higher else -1
    other = numbered.select(
        F.col("category_id").alias("o_category"), (F.col("pos") - step).alias("o_pos"),
        F.col("price").alias("other_price"), F.col("first_id").alias("other_id"),
    )
    paired = numbered.join(
        other, (F.col("category_id") == F.col("o_category")) & (F.col("pos") == F.col("o_pos")), "left"
    ).select("category_id", "price", "other_price", "other_id")
    return products.select("product_id", "category_id", "price").join(paired, ["category_id", "price"])


def next_higher_priced_product(spark: SparkSession, path: str) -> DataFrame:
    """For each priced product: the next strictly higher price in its category and the lowest id at it."""
    out = _price_neighbours(spark, path, higher=True)
    return out.select(
        "product_id", "category_id", "price", F.col("other_price").alias("next_price"),
        F.col("other_id").alias("next_product_id"),
    )


NEXT_HIGHER_PRICED_PRODUCT_SQL = """
WITH p AS (SELECT * FROM products WHERE price IS NOT NULL AND category_id IS NOT NULL),
lv AS (SELECT category_id, price, min(product_id) AS first_id FROM p GROUP BY 1, 2),
nx AS (SELECT category_id, price, lead(price) OVER (PARTITION BY category_id ORDER BY price) AS np,
              lead(first_id) OVER (PARTITION BY category_id ORDER BY price) AS nid FROM lv)
SELECT p.product_id, p.category_id, p.price, nx.np AS next_price, nx.nid AS next_product_id
FROM p JOIN nx ON nx.category_id = p.category_id AND nx.price = p.price
"""


def previous_lower_priced_product(spark: SparkSession, path: str) -> DataFrame:
    """For each priced product: the next strictly lower price in its category and the lowest id at it."""
    out = _price_neighbours(spark, path, higher=False)
    return out.select(
        "product_id", "category_id", "price", F.col("other_price").alias("previous_price"),
        F.col("other_id").alias("previous_product_id"),
    )


PREVIOUS_LOWER_PRICED_PRODUCT_SQL = """
WITH p AS (SELECT * FROM products WHERE price IS NOT NULL AND category_id IS NOT NULL),
lv AS (SELECT category_id, price, min(product_id) AS first_id FROM p GROUP BY 1, 2),
nx AS (SELECT category_id, price, lag(price) OVER (PARTITION BY category_id ORDER BY price) AS pp,
              lag(first_id) OVER (PARTITION BY category_id ORDER BY price) AS pid FROM lv)
SELECT p.product_id, p.category_id, p.price, nx.pp AS previous_price, nx.pid AS previous_product_id
FROM p JOIN nx ON nx.category_id = p.category_id AND nx.price = p.price
"""


def stock_cover(spark: SparkSession, path: str, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at the pace of the last ``days``, and the money it ties up.

    Products without stock are left out. ``days_of_cover`` is NULL for what did not
    sell: that stock lasts for ever at this pace.
    """
    t = load(spark, path)
    last = F.lit(as_of).cast("date")
    stock = t.inventory.groupBy("product_id").agg(F.sum("stock").alias("stock")).where("stock > 0")
    sold = order_lines(t, "order_date", line_columns=("product_id", "quantity")).where(F.col("order_date") <= last)
    recent = F.when(F.col("order_date") > F.date_sub(last, days), F.col("quantity"))
    pace = sold.groupBy("product_id").agg(F.sum(recent).alias("sold"), F.max("order_date").alias("last_sold"))
    units = F.coalesce("sold", F.lit(0))
    return t.products.join(stock, "product_id").join(pace, "product_id", "left").select(
        "product_id", "product_name", "stock", money(F.col("stock") * F.col("cogs")).alias("stock_value"), units.alias("units_sold"), "last_sold",
        F.when(units > 0, F.col("stock") * float(days) / units).alias("days_of_cover"))


STOCK_COVER_SQL = f"""
WITH {DISTINCT_FACTS},
s AS (SELECT product_id, sum(stock) AS stock FROM inventory GROUP BY 1 HAVING sum(stock) > 0),
p AS (SELECT l.product_id, sum(l.quantity) FILTER (o.order_date > DATE '2024-12-31' - 90) AS sold, max(o.order_date) AS last_sold
      FROM l JOIN o ON o.order_id = l.order_id WHERE o.order_date <= DATE '2024-12-31' GROUP BY 1)
SELECT g.product_id, g.product_name, CAST(s.stock AS BIGINT) AS stock, CAST(s.stock * g.cogs AS DECIMAL(38,2)) AS stock_value,
       CAST(coalesce(p.sold, 0) AS BIGINT) AS units_sold, p.last_sold,
       CASE WHEN p.sold > 0 THEN CAST(s.stock AS DOUBLE) * 90 / CAST(p.sold AS DOUBLE) END AS days_of_cover
FROM products g JOIN s ON s.product_id = g.product_id LEFT JOIN p ON p.product_id = g.product_id
"""
