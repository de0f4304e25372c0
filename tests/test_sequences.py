"""Purchase sequences against a plain loop over made-up histories."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

import pytest

from souk.operators.sequences import purchase_sequences

START = dt.date(2024, 1, 1)


def follows(days: list[tuple[dt.date, set[int]]], wanted: tuple[int, ...]) -> bool:
    at = 0
    for _, products in days:
        if at < len(wanted) and wanted[at] in products:
            at += 1
    return at == len(wanted)


def test_equals_a_plain_loop(spark, make_tables):
    rng = random.Random(5)
    orders, lines = [], []
    for customer in range(1, 41):
        # Customer 1 buys in bulk; 40 is unknown.
        for _ in range(60 if customer == 1 else rng.randrange(6)):
            number = len(orders) + 1
            day = rng.choice([None] + [START + dt.timedelta(days=n) for n in range(12)])
            orders.append((number, day, customer, 1, None))
            lines += [(len(lines) + i, number, p, 1, None) for i, p in enumerate(rng.choices([1, 1, 2, 3, 4, 5, None, 99], k=3), 1)]
    folder = make_tables(customers=[(c, "A", "B", None) for c in range(1, 40)], products=[(p, "P", None, None, None) for p in range(1, 6)],
                         market_orders=orders + orders[:5], order_items=lines + lines[:9])
    histories: dict[int, dict[dt.date, set[int]]] = {}
    for number, day, customer, *_ in orders:
        bought = {p for _, o, p, *_ in lines if o == number and p in range(1, 6)}
        if day and customer < 40 and bought:
            histories.setdefault(customer, {}).setdefault(day, set()).update(bought)
    ordered = [sorted(h.items()) for h in histories.values()]
    count = {w: sum(follows(h, w) for h in ordered) for n in range(1, 6) for w in product(range(1, 6), repeat=n)}
    for share in (0.1, 0.25):
        wanted = {w: (n, pytest.approx(n / count[w[:-1]])) for w, n in count.items() if len(w) > 1 and n >= share * len(ordered)}
        assert max(map(len, wanted)) < 5
        found = {tuple(r["products"]): (r["buyers"], r["next_share"]) for r in purchase_sequences(spark, folder, share).collect()}
        assert found == wanted


def test_no_orders(spark, make_tables):
    assert purchase_sequences(spark, make_tables()).collect() == []
