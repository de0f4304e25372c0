"""Rows are spread over all shuffle partitions, however few bytes they take."""

from __future__ import annotations

from contextlib import contextmanager
from decimal import Decimal

from souk.operators.integrity import check_foreign_keys
from souk.operators.products import category_lines
from souk.tables import load

LINES = [(i, i, 1, 1, Decimal("2.00")) for i in range(50)]


@contextmanager
def no_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set(name, before)


def test_references_are_spread(spark, make_tables):
    folder = make_tables(order_items=LINES, market_orders=[(i, None, None, None, None) for i in range(10)])
    with no_broadcasts(spark) as partitions:
        orphans = check_foreign_keys(spark, folder)
        assert orphans.rdd.getNumPartitions() >= partitions
        assert orphans.where("column_name = 'order_id'").count() == 40


def test_order_lines_are_spread(spark, make_tables):
    folder = make_tables(order_items=LINES + LINES[:5], market_orders=[(i, None, 1, 1, "Completed") for i in range(50)])
    t = load(spark, folder)
    with no_broadcasts(spark) as partitions:
        for rows in (t.lines("order_id"), t.orders("customer_id"), t.lines("order_id").join(t.orders("customer_id"), "order_id")):
            assert rows.rdd.getNumPartitions() == partitions
            assert rows.count() == 50


def test_lines_of_a_best_seller_are_spread(spark, make_tables):
    folder = make_tables(order_items=LINES, market_orders=[(i, None, 1, 1, "Completed") for i in range(50)],
                         products=[(1, "Lamp", Decimal("2.00"), Decimal("1.00"), 7)])
    with no_broadcasts(spark) as partitions:
        sizes = [len(part) for part in category_lines(load(spark, folder)).rdd.glom().collect()]
        assert len(sizes) == partitions
        assert sum(sizes) == 50
        assert max(sizes) < 50
