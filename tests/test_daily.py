"""Sales books: days posted one after another, seen by reports, with unfinished runs left out. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import assert_same, duck_connection

from souk.operators.customers import unique_customer_count
from souk.operators.products import top_selling_products
from souk.plans import cube, daily
from souk.plans.build import build_retail_tables
from souk.plans.posting import post_sales
from souk.tables import load

DAYS = [dt.date(2024, 12, 1) + dt.timedelta(days=n) for n in range(4)]


def request(seq, day, order, item, product, quantity):
    return (seq, day, dt.datetime.combine(day, dt.time(23, 59)), order, 1, 1, item, product, quantity)


@pytest.fixture
def folder(make_tables):
    return make_tables(
        customers=[(1, "Ann", "Lee", "Ohio")], sellers=[(1, "S", "USA")],
        products=[(1, "Desk", Decimal("10.00"), Decimal("4.00"), 1), (2, "Lamp", Decimal("3.00"), Decimal("1.00"), 1)],
        inventory=[(1, 1, 10, 1, DAYS[0]), (2, 1, 4, 2, DAYS[0]), (3, 2, None, 1, DAYS[0]), (4, 2, 5, 2, DAYS[0])],
        market_orders=[(1, DAYS[0], 1, 1, "Completed")], order_items=[(1, 1, 2, 1, Decimal("3.00"))],
        sale_requests=[
            request(1, DAYS[0], 10, 10, 1, 8), request(1, DAYS[0], 10, 10, 1, 8),
            request(2, DAYS[0], 11, 11, 1, 5),      # two are left
            request(3, DAYS[1], 11, 12, 1, 1),      # its order id belongs to a refused request of the day before
            request(4, DAYS[1], 12, 13, 1, 2),
            request(5, DAYS[3], 13, 14, 1, 1),      # none is left
            request(6, DAYS[3], 14, 15, 2, 5),
            request(7, DAYS[3], 10, 16, 2, 0),      # order id of the first day
        ])


LEDGER = {
    (DAYS[0], 1, 1, 1, 10, 8, 2), (DAYS[0], 2, 1, 2, 4, 8, -4),
    (DAYS[1], 1, 1, 1, 2, 2, 0), (DAYS[1], 2, 1, 2, -4, 2, -6),
    (DAYS[3], 3, 2, 1, None, 5, None), (DAYS[3], 4, 2, 2, 5, 5, 0),
}


def test_days_follow_each_other(spark, folder, tmp_path):
    assert {tuple(r) for r in daily.post_sales_by_day(spark, folder, out=str(tmp_path / "whole")).collect()} == LEDGER
    book = str(tmp_path / "book")
    daily.open_book(spark, folder, book)
    assert daily.stock_ledger(spark, book).collect() == []
    assert [daily.post_days(spark, book, until=d) for d in (*DAYS, DAYS[3])] == [1, 1, 0, 1, 0]
    assert {tuple(r) for r in daily.stock_ledger(spark, book).collect()} == LEDGER
    assert {r["inventory_id"]: r["stock"] for r in load(spark, book).inventory.collect()} == {1: 0, 2: -6, 3: None, 4: 0}


def test_reports_see_all_posted_days_and_no_unfinished_run(spark, folder, tmp_path):
    book = str(tmp_path / "book")
    daily.open_book(spark, folder, book)
    daily.post_days(spark, book, until=DAYS[0])
    orders = lambda: sorted(r["order_id"] for r in load(spark, book).orders().collect())
    assert orders() == [1, 10]
    # A run that stops before its days are listed.
    spark.createDataFrame([(99, DAYS[1], 1, 1, None)], load(spark, folder).raw("market_orders").schema).write.parquet(
        os.path.join(book, "market_orders", "run=run-stopped", f"sale_day={DAYS[1]}"))
    assert orders() == [1, 10]
    daily.post_days(spark, book)
    assert orders() == [1, 10, 12, 14]
    sales = {r["product_name"]: r["total_sales"] for r in top_selling_products(spark, book).collect()}
    assert sales == {"Desk": Decimal("100.00"), "Lamp": Decimal("18.00")}
    assert unique_customer_count(spark, book).first()[0] == 1
    # Keys of posted orders are taken, and no stock is left for the refused ones; the history is as it was.
    assert {r["status"] for r in post_sales(spark, book).collect()} == {"duplicate_key", "unavailable"}
    assert load(spark, folder).raw("market_orders").count() == 1
    assert build_retail_tables(spark, book, out=str(tmp_path / "store")).count() == 4


def test_equals_reference(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert_same(daily.post_sales_by_day(spark, folder), duck_connection(folder), daily.POST_SALES_BY_DAY_SQL)


def test_summary_follows_the_book(spark, make_tables, tmp_path):
    """Updates in any split equal a full count, also where a new sale brings an order that old lines named already."""
    tables = dict(
        categories=[(1, "Home"), (2, "Toys")], customers=[(1, "Ann", "Lee", "Ohio")], sellers=[(1, "S", "USA")],
        products=[(1, "Desk", Decimal("10.00"), None, 1), (2, "Lamp", Decimal("3.00"), None, 2)],
        inventory=[(1, 1, 100, 1, DAYS[0]), (2, 2, 100, 1, DAYS[0])],
        market_orders=[(1, dt.date(2024, 11, 1), 1, 1, "Completed")],
        order_items=[(1, 1, 2, 1, Decimal("3.00")), (2, 20, 1, 4, Decimal("9.00")), (3, 20, 2, None, Decimal("1.00")),
                     (4, 21, 1, None, Decimal("9.00")), (5, None, 1, 2, None)],
        sale_requests=[request(1, DAYS[0], 20, 100, 1, 2), request(2, DAYS[1], 30, 101, 2, 1), request(3, DAYS[3], 31, 102, 1, 5),
                       request(4, DAYS[3], 21, 103, 2, 0)])
    folder = make_tables(**tables)
    book, store = str(tmp_path / "book"), str(tmp_path / "summary")
    daily.open_book(spark, folder, book)
    cube.start_summary(spark, book, store)
    assert_same(cube.update_summary(spark, book, store), duck_connection(folder), cube.BUILD_SALES_CUBE_SQL)
    for day in DAYS:
        daily.post_days(spark, book, until=day)
        found = sorted(map(str, cube.update_summary(spark, book, store).collect()))
        assert found == sorted(map(str, cube.sales_cube(spark, book).collect()))
        assert found == sorted(map(str, cube.update_summary(spark, book, store).collect()))
    assert_same(cube.refresh_sales_cube(spark, folder), duck_connection(folder), cube.REFRESH_SALES_CUBE_SQL)


def test_refreshed_summary_equals_reference(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert_same(cube.refresh_sales_cube(spark, folder), duck_connection(folder), cube.REFRESH_SALES_CUBE_SQL)
