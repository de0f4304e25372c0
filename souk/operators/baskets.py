"""Products that sell together, and recommendations learned from them.

A basket is the set of known products on the lines of one order. Pairs are
formed inside baskets only, which hold a handful of products each, and are
counted with partial aggregation, so a product in a tenth of all baskets is
combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.ranking import materialize, row_number_global
from souk.session import spread, store
from souk.tables import RetailTables, load

# Most entries in one list of alike products, and the unit that their likeness is kept in.
LIST, BILLION = 100, 1_000_000_000


def _baskets(t: RetailTables) -> DataFrame:
    """(order_id, product_id), each known product of an order once, clustered by order."""
    lines = t.raw("order_items").select("order_id", "product_id").where("order_id is not null and product_id is not null")
    known = lines.join(t.products.select("product_id"), "product_id", "left_semi")
    return materialize(known.repartition("order_id").dropDuplicates(["order_id", "product_id"]))


def _pairs(baskets: DataFrame) -> DataFrame:
    """Per pair of products that share a basket: baskets with both and with each."""
    per_product = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    together = (
        baskets.withColumnRenamed("product_id", "product_a").join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    return together.join(per_product.toDF("product_a", "orders_a"), "product_a").join(
        per_product.toDF("product_b", "orders_b"), "product_b")


def products_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """Every pair of products sold in one order, and how much more often than chance (``lift``)."""
    t = load(spark, path)
    baskets = _baskets(t)
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    names = t.products.select("product_id", "product_name")
    return (
        _pairs(baskets).join(names.toDF("product_a", "name_a"), "product_a").join(names.toDF("product_b", "name_b"), "product_b")
        .select("product_a", "product_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, pa.product_name AS name_a, pb.product_name AS name_b, p.n AS orders_together,
       na.n AS orders_a, nb.n AS orders_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
JOIN products pa ON pa.product_id = product_a JOIN products pb ON pb.product_id = product_b
"""


def recommend_products(spark: SparkSession, path: str, n: int = 5, similar: int | None = 20) -> DataFrame:
    """For every customer, up to ``n`` products that the customer has not bought, best first.

    Two products are alike by the cosine of their baskets. A product's score
    for a customer is the sum of its likeness to what the customer bought, over
    each bought product's ``similar`` most alike ones, which keeps chance
    encounters out; None counts them all. The best sellers that the customer lacks
    fill up with score 0, so everyone gets ``n`` products unless fewer are left to
    buy. Ties go to the smaller product id.
    """
    t = load(spark, path)
    baskets = _baskets(t)
    likeness = F.round(F.col("orders_together") / F.sqrt(F.col("orders_a").cast("double") * F.col("orders_b")), 9).alias("likeness")
    pairs = _pairs(baskets).select("product_a", "product_b", likeness)
    both = pairs.union(pairs.select("product_b", "product_a", "likeness")).toDF("product_id", "other", "likeness")
    nearest = Window.partitionBy("product_id").orderBy(F.desc("likeness"), "other")
    alike = both.withColumn("nth", F.row_number().over(nearest) - 1)
    if similar is not None:
        alike = alike.where(F.col("nth") < similar)
    # Products travel to the customers by short numbers, in lists, and likeness as billionths: a fraction of the bytes.
    numbers = row_number_global(t.products.select("product_id", "product_name"), [F.col("product_id")], "number").withColumn("number", F.col("number").cast("int"))
    others = numbers.select(F.col("product_id").alias("other"), F.col("number").alias("other_number"))
    lists = (
        alike.join(others, "other").groupBy("product_id", F.expr(f"nth div {LIST}").alias("part"))
        .agg(F.collect_list(F.struct("other_number", F.round(F.col("likeness") * BILLION).cast("int").alias("billionths"))).alias("alike"))
        .select("product_id", F.col("alike.other_number").alias("others"), F.col("alike.billionths").alias("billionths"))
    )
    owners = t.orders("customer_id", where=F.col("customer_id").isNotNull())
    bought = store(
        baskets.join(owners, "order_id").select("customer_id", "product_id").distinct()
        .join(t.customers.select("customer_id"), "customer_id", "left_semi"), "recommend_products")
    learned = spread(
        bought.join(numbers.select("product_id", "number").join(lists, "product_id", "left"), "product_id").drop("product_id"), "customer_id", times=8)
    # The bought product itself comes without a likeness, which marks it as owned.
    entries = F.concat(F.array(F.struct(F.col("number"), F.lit(None).cast("int").alias("billionths"))),
                       F.coalesce(F.arrays_zip(F.col("others").alias("number"), F.col("billionths")), F.array()))
    scored = (
        learned.select("customer_id", F.inline(entries)).groupBy("customer_id", "number")
        .agg(F.round(F.sum(F.col("billionths") / BILLION), 6).alias("score"), F.count_if(F.col("billionths").isNull()).alias("owned"))
        .where("owned = 0").drop("owned")
    )
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "number")
    ranked = F.row_number().over(order)
    top = store(scored.withColumn("rank", ranked).where(F.col("rank") <= n).drop("rank"), "recommend_products")

    # Best sellers can only reach the list of a customer who has fewer than n products with a score.
    full = top.where("score > 0").groupBy("customer_id").count().where(F.col("count") >= n)
    short = t.customers.select("customer_id").join(full, "customer_id", "left_anti")
    sold = numbers.select("product_id", "number").join(baskets.groupBy("product_id").count(), "product_id", "left")
    best = row_number_global(sold.select("product_id", "number", F.coalesce("count", F.lit(0)).alias("sold")), [F.desc("sold"), F.col("product_id")], "place")
    # A customer who bought b products lacks at least n of the n + b best sellers.
    owned = short.join(bought.groupBy("customer_id").count(), "customer_id", "left")
    places = owned.select("customer_id", F.explode(F.sequence(F.lit(1), F.coalesce("count", F.lit(0)) + n)).alias("place"))
    popular = places.join(best, "place").join(bought, ["customer_id", "product_id"], "left_anti").select("customer_id", "number", F.lit(0.0).alias("score"))
    filled = top.union(popular).groupBy("customer_id", "number").agg(F.max("score").alias("score"))
    return filled.withColumn("rank", ranked).where(F.col("rank") <= n).join(numbers, "number").select(
        "customer_id", "rank", "product_id", "product_name", "score")
