"""Sign-ups, waiting orders and delivery times, on made-up rows and against reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import assert_same, duck_connection

from souk.operators import fulfilment, registrations
from souk.plans import deliveries

D = dt.date


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", [
    (registrations.registered_non_buyers, registrations.REGISTERED_NON_BUYERS_SQL),
    (registrations.time_to_first_order, registrations.TIME_TO_FIRST_ORDER_SQL),
    (fulfilment.shipping_backlog, fulfilment.SHIPPING_BACKLOG_SQL),
    (deliveries.delivery_time_percentiles, deliveries.DELIVERY_TIME_PERCENTILES_SQL),
])
def test_equals_reference(spark, data_root, folder_name, query, sql):
    folder = os.path.join(data_root, folder_name)
    assert_same(query(spark, folder), duck_connection(folder), sql)


def test_short_watches_do_not_count_as_never(spark, make_tables):
    # Customer 3 was watched for two days only, 4 ordered before registering, 5 has an undated order, 6 no registration.
    folder = make_tables(
        customers=[(c, "A", "B", "Ohio") for c in range(1, 7)],
        registrations=[(1, D(2024, 12, 1)), (2, D(2024, 12, 1)), (3, D(2024, 12, 29)), (4, D(2024, 12, 5)), (5, D(2024, 12, 1)), (9, D(2024, 1, 1))],
        market_orders=[(1, D(2024, 12, 2), 1, 1, None), (2, D(2024, 12, 11), 2, 1, None), (3, D(2024, 12, 1), 4, 1, None), (4, None, 5, 1, None)])
    found = [tuple(r) for r in registrations.time_to_first_order(spark, folder).orderBy("days").collect()]
    assert found == [(1, 3, 1, pytest.approx(1 / 3)), (10, 1, 1, 1.0)]
    idle = {r["customer_id"]: r["days_since_registration"] for r in registrations.registered_non_buyers(spark, folder).collect()}
    assert idle == {3: 2, 6: None}


def test_no_orders_no_backlog(spark, make_tables):
    assert fulfilment.shipping_backlog(spark, make_tables()).collect() == []


def test_months_added_one_by_one_equal_all_at_once(spark, data_root, tmp_path):
    folder, store = os.path.join(data_root, "odd"), str(tmp_path / "deliveries")
    for through in ("2020-03-15", "2020-03-20", "2022-01-01", None):
        deliveries.add_months(spark, folder, store, through)
    assert_same(deliveries.percentiles(deliveries.stored_months(spark, store)), duck_connection(folder), deliveries.DELIVERY_TIME_PERCENTILES_SQL)
