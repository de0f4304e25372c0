"""Stored summaries, cleaned labels, recommendations, forecast accuracy and hourly figures."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as M

import pytest

from compare import assert_same, duck_connection
from souk.operators.baskets import recommend_products
from souk.operators.forecast import demand_forecast_for_restock, restock_forecast_accuracy
from souk.plans import cube, labels
from souk.sources.parquet import table_path
from souk.streaming import hourly

D = dt.date


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [
    (cube.build_sales_cube, cube.BUILD_SALES_CUBE_SQL),
    (labels.standardise_labels, labels.STANDARDISE_LABELS_SQL),
    (hourly.stream_hourly_sales, hourly.STREAM_HOURLY_SALES_SQL),
])
def test_matches_reference(spark, data_root, folder_name, job, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same(job(spark, folder), duck_connection(folder), sql)


def test_labels_change_nothing_the_second_time(spark, data_root, tmp_path):
    folder, once, twice = os.path.join(data_root, "odd"), str(tmp_path / "once"), str(tmp_path / "twice")
    labels.standardise_labels(spark, folder, out=once)
    assert labels.standardise_labels(spark, once, out=twice).where("stored_value <> standard_value").count() == 0
    for table in labels.LABELS:
        first, second = (spark.read.parquet(table_path(run, table)) for run in (once, twice))
        landed = spark.read.parquet(table_path(folder, table)).distinct()
        assert first.count() == landed.count() and first.schema == landed.schema
        assert first.exceptAll(second).count() == 0


def test_hours_survive_a_restart(spark, data_root, tmp_path):
    folder, feed, run = os.path.join(data_root, "odd"), str(tmp_path / "feed"), str(tmp_path / "run")
    requests = spark.read.parquet(table_path(folder, "sale_requests"))
    middle = requests.approxQuantile("request_seq", [0.5], 0.0)[0]
    requests.where(f"request_seq <= {middle}").coalesce(1).write.parquet(feed)
    hourly.stream_hourly_sales(spark, folder, out=run, source=feed)
    # The second delivery repeats some requests of the first.
    requests.where(f"request_seq > {middle} - 5").coalesce(1).write.mode("append").parquet(feed)
    assert_same(hourly.stream_hourly_sales(spark, folder, out=run, source=feed), duck_connection(folder), hourly.STREAM_HOURLY_SALES_SQL)


def test_recommendations_follow_shared_baskets(spark, make_tables):
    # Made-up sales: 1 and 2 sell together, 3 sells alone, customer 9 never bought.
    folder = make_tables(
        customers=[(c, "A", "B", "Ohio") for c in (1, 2, 3, 9)],
        products=[(p, f"P{p}", M("1.00"), M("0.50"), None) for p in (1, 2, 3)],
        market_orders=[(o, D(2024, 1, 1), o, 1, "Completed") for o in (1, 2, 3)],
        order_items=[(1, 1, 1, 1, M("1.00")), (2, 1, 2, 1, M("1.00")), (3, 2, 1, 1, M("1.00")), (4, 3, 3, 1, M("1.00")),
                     (5, 3, None, 1, M("1.00")), (6, None, 2, 1, M("1.00"))],
    )
    got = {(r.customer_id, r.rank): (r.product_id, r.score) for r in recommend_products(spark, folder, n=2).collect()}
    # Customer 1 has bought the best sellers and everything like them, and gets what is left.
    assert got == {
        (1, 1): (3, 0.0), (2, 1): (2, round(1 / 2**0.5, 6)), (2, 2): (3, 0.0), (3, 1): (1, 0.0), (3, 2): (2, 0.0), (9, 1): (1, 0.0), (9, 2): (2, 0.0),
    }


def test_accuracy_uses_the_forecast_of_the_cutoff(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = restock_forecast_accuracy(spark, folder).collect()
    forecast = {r.product_id: r for r in demand_forecast_for_restock(spark, folder, as_of="2024-12-03", smoothing=0.5).collect()}
    actual = dict(duck_connection(folder).sql("""
        SELECT product_id, sum(quantity) FROM (SELECT DISTINCT * FROM order_items) WHERE quantity IS NOT NULL AND order_id IN (
          SELECT order_id FROM market_orders WHERE order_date BETWEEN DATE '2024-12-04' AND DATE '2024-12-31') GROUP BY 1""").fetchall())
    assert len(rows) == 3 * len(forecast) and any(actual.get(p) for p in forecast)
    for r in rows:
        assert r.actual_units == actual.get(r.product_id, 0)
        assert r.error_units == r.forecast_units - r.actual_units and r.short_units == max(0, r.actual_units - r.stock_target)
        if r.smoothing == M("0.5"):
            f = forecast[r.product_id]
            assert r.forecast_units == pytest.approx(f.forecast_demand)
            assert r.stock_target == pytest.approx(f.forecast_demand + f.safety_stock)


def test_hours_are_those_of_the_clock(spark, make_tables):
    """An hour that a time zone skips in spring is one like any other."""
    arrivals = [dt.datetime(2024, 3, 10, 2, 30, 1, 5), dt.datetime(2024, 3, 10, 2, 59, 59, 999999), dt.datetime(2024, 3, 10, 3, 0)]
    folder = make_tables(sale_requests=[(i, D(2024, 3, 10), at, i, None, None, i, 1, 1) for i, at in enumerate(arrivals)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r["hour_start"]: r["requests"] for r in hourly.stream_hourly_sales(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {dt.datetime(2024, 3, 10, 2): 2, dt.datetime(2024, 3, 10, 3): 1}
