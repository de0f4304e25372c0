"""Stock cover, order facts and unusual days, against reference SQL and on made-up sales."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import assert_same, duck_connection

from souk.operators import products, unusual
from souk.plans import facts

START = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", [
    (products.stock_cover, products.STOCK_COVER_SQL),
    (facts.build_order_facts, facts.BUILD_ORDER_FACTS_SQL),
    (unusual.unusual_seller_days, unusual.UNUSUAL_SELLER_DAYS_SQL),
])
def test_equals_reference(spark, data_root, folder_name, query, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same(query(spark, folder), duck_connection(folder), sql, allow_empty=query is unusual.unusual_seller_days)


def test_spikes_and_outages_but_no_weekends(spark, make_tables):
    """Ten orders on weekdays and two on weekends are usual; one surge and one silent Monday are not."""
    surge, silent = START + dt.timedelta(days=100), START + dt.timedelta(days=7 * 20)
    orders, number = [], 0
    for n in range(200):
        day = START + dt.timedelta(days=n)
        for _ in range(60 if day == surge else 0 if day == silent else 2 if day.weekday() > 4 else 10 + n % 2):
            number += 1
            orders.append((number, day, 1, 1, "Completed"))
    folder = make_tables(sellers=[(1, "S", "USA")], market_orders=orders)
    last = (START + dt.timedelta(days=199)).isoformat()
    assert {r["order_date"] for r in unusual.unusual_seller_days(spark, folder, as_of=last).collect()} == {surge, silent}
