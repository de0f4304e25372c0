"""Demand forecast for restocking.

For every catalogue product, weekly demand over a recent history window is
summarised into an exponentially weighted level (recent weeks count more)
and a spread; the level projects demand over the coming weeks, the spread
sizes a safety stock, and stock on hand turns both into weeks of cover, a
reorder quantity and the date by which to restock.

Weeks are counted back from ``as_of``: week 0 holds the seven days ending on
``as_of``. Weeks without sales count as zero demand; they need no rows,
because every statistic here is a weighted sum over weeks. Demand is the
units on order lines with a positive quantity whose order is not
'Cancelled'. Everything is an aggregation per (product, week) and then per
product, so partial aggregation absorbs a product with a large share of lines.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.tables import load


def ewma_weights(history_weeks: int, smoothing: float) -> list[float]:
    """Normalised weights of weeks 0..history_weeks-1 (0 = most recent)."""
    raw = [smoothing * (1 - smoothing) ** k for k in range(history_weeks)]
    total = sum(raw)
    return [w / total for w in raw]


def weekly_demand(spark: SparkSession, path: str, as_of: dt.date, history_weeks: int) -> DataFrame:
    """Units per (product_id, week), week 0 ending on ``as_of``, over ``history_weeks`` weeks."""
    t = load(spark, path)
    first = as_of - dt.timedelta(days=7 * history_weeks - 1)
    status = F.col("order_status")
    orders = t.orders(
        "order_date",
        where=F.col("order_date").between(F.lit(first), F.lit(as_of)) & (status.isNull() | (status != "Cancelled")),
    )
    lines = t.lines("order_id", "product_id", "quantity", amount=False, where=F.col("quantity") > 0)
    joined = lines.join(orders, "order_id").where(F.col("product_id").isNotNull())
    week = F.floor(F.datediff(F.lit(as_of), F.col("order_date")) / 7).cast("int")
    return joined.groupBy("product_id", week.alias("week")).agg(F.sum("quantity").alias("units"))


def demand_level(history_weeks: int, smoothing: float) -> Column:
    """Weekly demand of a product over its weekly rows, recent weeks weighing more."""
    weights = F.array(*[F.lit(w) for w in ewma_weights(history_weeks, smoothing)])
    return F.sum(F.element_at(weights, F.col("week") + 1) * F.col("units"))


def demand_spread(history_weeks: int) -> Column:
    """Standard deviation of a product's weekly demand; weeks without a row are zero."""
    mean = F.sum("units").cast("double") / history_weeks
    squares = F.sum(F.col("units").cast("double") * F.col("units")) / history_weeks
    return F.sqrt(F.greatest(squares - mean * mean, F.lit(0.0)))


def demand_forecast_for_restock(spark: SparkSession, path: str, as_of: str = "2024-12-31", history_weeks: int = 12,
                                horizon_weeks: int = 4, smoothing: float = 0.3,
                                service_z: float = 1.65) -> DataFrame:
    """Per catalogue product: weekly demand level and spread, forecast, stock cover and reorder need.

    ``service_z`` is the normal quantile of the wanted service level (1.65 for
    about 95%): safety stock = z x weekly spread x sqrt(horizon).
    """
    day = dt.date.fromisoformat(str(as_of))
    stats = weekly_demand(spark, path, day, history_weeks).groupBy("product_id").agg(
        demand_level(history_weeks, smoothing).alias("level"), demand_spread(history_weeks).alias("spread"))
    t = load(spark, path)
    stock = t.inventory.where(F.col("stock").isNotNull()).groupBy("product_id").agg(
        F.sum(F.greatest(F.col("stock"), F.lit(0))).alias("on_hand")
    )
    joined = t.products.select("product_id", "product_name").join(stats, "product_id", "left").join(
        stock, "product_id", "left"
    )
    level = F.coalesce(F.col("level"), F.lit(0.0))
    spread = F.coalesce(F.col("spread"), F.lit(0.0))
    on_hand = F.coalesce(F.col("on_hand"), F.lit(0)).cast("bigint")
    forecast = level * horizon_weeks
    safety = F.lit(service_z * math.sqrt(horizon_weeks)) * spread
    cover = F.when(level > 0, on_hand.cast("double") / level)
    need = F.ceil(F.greatest(forecast + safety - on_hand.cast("double"), F.lit(0.0))).cast("bigint")
    restock_by = F.when(
        cover < horizon_weeks, F.date_add(F.lit(day), F.floor(cover * 7).cast("int"))
    )
    return joined.select(
        "product_id", "product_name",
        level.alias("weekly_demand"), spread.alias("demand_std"), forecast.alias("forecast_demand"),
        safety.alias("safety_stock"), on_hand.alias("stock_on_hand"), cover.alias("weeks_of_cover"),
        need.alias("reorder_quantity"), restock_by.alias("restock_by"),
    )


def restock_forecast_accuracy(spark: SparkSession, path: str, cutoff: str = "2024-12-03", weeks: int = 4,
                              smoothing: tuple[float, ...] = (0.2, 0.5, 0.8), history_weeks: int = 12,
                              service_z: float = 1.65) -> DataFrame:
    """The restocking forecast made at ``cutoff``, beside the units ordered in the ``weeks`` after it.

    One row per smoothing value and catalogue product. ``short_units`` is what
    the forecast with its safety stock would not have covered. All smoothing
    values are taken from one pass over the history.
    """
    day = dt.date.fromisoformat(str(cutoff))
    stats = weekly_demand(spark, path, day, history_weeks).groupBy("product_id").agg(
        F.array(*[F.struct(F.lit(s).cast("decimal(2,1)").alias("smoothing"), demand_level(history_weeks, s).alias("level"))
                  for s in smoothing]).alias("levels"),
        demand_spread(history_weeks).alias("spread"))
    t = load(spark, path)
    after = F.col("order_date").between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=7 * weeks)))
    actual = t.lines("order_id", "product_id", "quantity", amount=False).join(t.orders(where=after).select("order_id"), "order_id").groupBy(
        "product_id").agg(F.sum("quantity").alias("units"))
    none = F.array(*[F.struct(F.lit(s).cast("decimal(2,1)").alias("smoothing"), F.lit(0.0).alias("level")) for s in smoothing])
    rows = t.products.select("product_id").join(stats, "product_id", "left").join(actual, "product_id", "left").select(
        "product_id", F.coalesce("units", F.lit(0)).alias("actual_units"),
        (F.coalesce("spread", F.lit(0.0)) * service_z * math.sqrt(weeks)).alias("safety"), F.explode(F.coalesce("levels", none)).alias("l"))
    forecast = F.col("l.level") * weeks
    target = forecast + F.col("safety")
    return rows.select(
        "l.smoothing", "product_id", "actual_units", forecast.alias("forecast_units"), target.alias("stock_target"),
        (forecast - F.col("actual_units")).alias("error_units"), F.greatest(F.col("actual_units") - target, F.lit(0.0)).alias("short_units"))
