"""Products that customers buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.ranking import materialize
from souk.tables import load

# Longer than any sequence of purchases on different days.
ANY_LENGTH = 1_000_000


def purchase_sequences(spark: SparkSession, path: str, min_share: float = 0.01) -> DataFrame:
    """Every sequence of two or more products that at least ``min_share`` of all buyers follow.

    A buyer follows a sequence by buying its products in that order, each on a later
    day than the one before, whatever else lies between. ``next_share`` is the share of
    those who followed it without the last product and then bought that one too.

    Products that too few customers buy cannot be part of such a sequence and go first,
    so even a bulk buyer's history is no longer than the days times the common products.
    """
    t = load(spark, path)
    orders = t.orders("order_date", "customer_id", where=F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    lines = t.lines("order_id", "product_id", amount=False, where=F.col("product_id").isNotNull())
    bought = materialize(
        lines.join(orders, "order_id").select("customer_id", "order_date", "product_id").distinct()
        .join(t.customers.select("customer_id"), "customer_id", "left_semi").join(t.products.select("product_id"), "product_id", "left_semi"))
    buyers = bought.agg(F.count_distinct("customer_id")).first()[0]
    least = min_share * buyers * (1 - 1e-12)
    common = bought.groupBy("product_id").agg(F.count_distinct("customer_id").alias("buyers")).where(F.col("buyers") >= least)
    days = bought.join(common, "product_id", "left_semi").groupBy("customer_id", "order_date").agg(F.collect_list("product_id").alias("products"))
    histories = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("order_date", "products"))).alias("days"))
    # The share is of all buyers, also of those who bought nothing common.
    known = histories.count()
    miner = PrefixSpan(minSupport=min(1.0, least / max(known, 1)), maxPatternLength=ANY_LENGTH, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories.select(F.col("days.products").alias("sequence")))
    # Products bought on one day have no order between them.
    single = materialize(found.where(F.forall("sequence", lambda day: F.size(day) == 1)).select(F.flatten("sequence").alias("products"), F.col("freq").alias("buyers")))
    before = single.select(F.col("products").alias("start"), F.col("buyers").alias("started"))
    return single.where(F.size("products") > 1).join(before, F.slice("products", 1, F.size("products") - 1) == F.col("start")).select(
        "products", "buyers", (F.col("buyers") / F.col("started")).alias("next_share"))
