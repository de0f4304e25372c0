"""Hand-built edge cases for the reports: NULLs, ties, copies, ranges, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from souk.operators import customers, fulfilment, products, sellers

D = dt.date
M = Decimal


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    from souk.schema import SCHEMAS

    # Made-up marketplace rows for the test; names and amounts are invented.
    rows = dict(
        categories=[(1, "Home"), (2, "Garden")],
        customers=[(1, "Ann", None, "Texas"), (2, "Bob", "Lee", "Texas"), (3, "Bob", "Lee", "Ohio"),
                   (4, "Cy", "Zed", "Ohio"), (5, "Dee", "Ray", "Ohio")],
        sellers=[(1, "S1", "USA"), (2, "S2", "UK"), (3, "S3", "USA")],
        products=[(1, "P1", M("10.00"), M("5.00"), 1), (2, "P2", M("20.00"), M("8.00"), 2),
                  (3, "P3", M("4.00"), M("1.00"), None)],
        market_orders=[
            (10, D(2023, 8, 1), 1, 1, "Completed"), (10, D(2023, 8, 1), 1, 1, "Completed"),  # a copy
            (11, D(2024, 7, 30), 1, 1, "Completed"), (12, D(2023, 10, 15), 2, 2, "Returned"),
            (13, D(2023, 10, 15), 2, 3, None), (14, D(2024, 12, 1), None, None, "Inprogress"),
            (15, D(2022, 5, 1), 3, 2, "Completed"), (16, D(2022, 5, 1), 5, 2, "Completed"),
            (17, D(2023, 11, 1), 2, 1, None), (18, D(2024, 12, 2), 1, 1, "Inprogress"),
        ],
        order_items=[
            (100, 10, 1, 1, M("1.00")), (101, 10, 1, 1, M("1.00")), (102, 10, 1, 1, M("1.00")),
            (102, 10, 1, 1, M("1.00")),  # a copy
            (103, 11, 2, 1, M("1.00")), (104, 11, 2, 1, M("1.00")), (105, 11, 2, 1, M("1.03")),
            (106, 12, 1, 5, M("10.00")), (107, 15, 3, 1, M("4.00")), (108, 16, 3, 1, M("4.00")),
            (109, 17, 1, 1, M("10.00")),
        ],
        payments=[(1, 10, D(2023, 8, 2), "Payment Successed"), (2, 10, D(2023, 8, 3), "Payment Failed"),
                  (3, 18, D(2024, 12, 2), "Payment Successed"), (4, 18, D(2024, 12, 3), "Payment Successed")],
    )
    root = tmp_path_factory.mktemp("edge")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_lines_count_as_orders_and_half_cent_rounds_up(spark, folder):
    got = {r.customer_id: r for r in customers.average_order_value(spark, folder, more_than=5).collect()}
    assert got[1].total_orders == 6 and got[1].average_order_value == M("1.01")
    assert customers.average_order_value(spark, folder, more_than=6).count() == 0


def test_rank_ties_are_kept(spark, folder):
    got = {(r.state, r.customer_id): r.rank for r in customers.top_customers_by_state(spark, folder, n=1).collect()}
    assert got == {("Texas", 1): 1, ("Ohio", 3): 1, ("Ohio", 5): 1}


def test_names_merge_and_non_buyers_stay(spark, folder):
    got = {r.full_name: r for r in customers.classify_customers(spark, folder).collect()}
    assert got["Bob Lee"].total_orders == 4 and got["Bob Lee"].total_returned == 1
    assert got["Cy Zed"].total_orders == 0 and got["Cy Zed"].customer_type == "new"
    assert got["Ann "].total_orders == 3


def test_null_name_parts(spark, folder):
    names = {r.order_id: r.customer_name for r in customers.orders_with_customers(spark, folder).collect()}
    assert names[14] == " " and names[10] == "Ann "
    with_orders = customers.customers_with_orders(spark, folder).collect()
    assert [r.order_id for r in with_orders if r.customer_id == 4] == [None]
    assert len(with_orders) == 8 + 1  # orders with a known customer, plus the one non-buyer


def test_non_buyers_sort_first(spark, folder):
    first = customers.customer_order_totals(spark, folder).first()
    assert (first.full_name, first.total_orders, first.total_revenue) == ("Cy Zed", 0, None)


def test_null_category_forms_its_own_group(spark, folder):
    got = {r.category_id: r for r in products.revenue_by_category(spark, folder).collect()}
    assert got[None].total_sales == M("8.00") and got[1].total_sales == M("63.00")
    assert sum(r.total_sales for r in got.values()) == M("74.03")


def test_months_on_range_ends_and_gaps(spark, folder):
    rows = fulfilment.monthly_sales_trend(spark, folder).orderBy("year", "month").collect()
    assert [(r.year, r.month, r.total_sales, r.last_month_sale) for r in rows] == [
        (2023, 8, M("3.00"), None), (2023, 10, M("50.00"), M("3.00")),
        (2023, 11, M("10.00"), M("50.00")), (2024, 7, M("3.03"), M("10.00"))]


def test_seller_without_lines_takes_a_top_slot(spark, folder):
    got = [tuple(r) for r in sellers.top_seller_performance(spark, folder, n=3).collect()]
    assert got == [(2, "S2", 2, 0, 2, M("100.00"))]


def test_inactive_sellers(spark, folder):
    got = [tuple(r) for r in sellers.inactive_sellers(spark, folder).collect()]
    assert got == [(2, "S2", D(2023, 10, 15), M("58.00"))]
    never = {r.seller_id for r in sellers.inactive_sellers(spark, folder, include_never_sold=True).collect()}
    assert never == {2, 3}


def test_null_status_counts_in_revenue_not_in_status(spark, folder):
    got = {r["categorized_status"]: r["count"] for r in fulfilment.order_status_counts(spark, folder).collect()}
    assert got == {"Delivered": 8, "Cancelled": 1}


def test_two_payments_double_the_amount(spark, folder):
    got = {r.order_id: r.total_amount_paid for r in fulfilment.amount_paid_per_order(spark, folder).collect()}
    assert got == {10: M("6.00")}
    pending = fulfilment.orders_pending_shipment(spark, folder).collect()
    assert sorted(r.payment_id for r in pending) == [3, 4]


def test_zero_base_year_gives_null_ratio(spark, folder):
    rows = products.revenue_decline(spark, folder, base_year=2022, year=2023).collect()
    assert rows and all(r.ratio is None for r in rows)


def test_top_sellers_keep_the_limit(spark, folder):
    got = [r.product_id for r in products.top_selling_products(spark, folder, n=2).collect()]
    assert got == [1, 3]


def test_order_grain_counts_distinct_orders(spark, folder):
    got = {r.customer_id: r for r in customers.average_order_value(spark, folder, more_than=1, grain="order").collect()}
    assert got[1].total_orders == 2 and got[1].average_order_value == M("3.02")
    by_state = {r.customer_id: r.total_orders for r in customers.top_customers_by_state(spark, folder, grain="order")
                .collect()}
    assert by_state[1] == 2 and by_state[2] == 2
    providers = fulfilment.revenue_by_shipping_provider(spark, folder, grain="order").collect()
    assert providers == []  # no shipments in these rows


def test_returns_ranked_by_units(spark, folder):
    got = [tuple(r) for r in products.most_returned_products(spark, folder, n=1, by="units").collect()]
    assert got == [(1, "P1", M("55.56"))]  # 5 of the 9 units of P1 sit on the returned order


def test_name_or_id_grouping(spark, folder):
    by_id = {r.customer_id: r.total_orders for r in customers.classify_customers(spark, folder, key="id").collect()}
    assert by_id[2] == 3 and by_id[3] == 1 and by_id[4] == 0


def test_equal_margins_share_a_rank(spark, make_tables):
    from souk.operators.products import average_product_price, product_profit_margin

    folder = make_tables(
        products=[(i, f"p{i}", Decimal("9.99"), Decimal("3.37"), 1) for i in range(1, 6)] + [(6, "free", None, None, 1), (7, "odd", Decimal("10.02"), None, 1)],
        order_items=[(i, i, i, i, Decimal("9.99")) for i in range(1, 6)],
    )
    assert {r.profit_rank for r in product_profit_margin(spark, folder).collect()} == {1}
    # (5 x 9.99 + 10.02) / 6 = 9.995, a half cent that rounds up.
    assert average_product_price(spark, folder).first()[0] == Decimal("10.00")


def test_outline_text_is_written_as_stored(spark, tmp_path):
    from souk.sources.csv import write_csv

    rows = [(2, "Texas ", " Ann "), (1, "Texas", "Bo"), (3, "", "Cy")]
    write_csv(spark.createDataFrame(rows, "line int, state string, name string").repartition(3), str(tmp_path / "o"), order="line")
    files = list((tmp_path / "o").glob("part-*"))
    assert len(files) == 1 and files[0].read_text() == "Texas,Bo\nTexas , Ann \n,Cy\n"
