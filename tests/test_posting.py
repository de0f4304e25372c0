"""Sale posting: the stock fold against a plain loop, worked cases, key checks, outputs, stream restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souk.operators.posting import fold_sorted_requests
from souk.plans.posting import post_sales
from souk.streaming.posting import post_sales_stream, stream_low_stock_alerts

DAY = dt.date(2024, 12, 1)
STAMP = dt.datetime(2024, 12, 1, 8, 0)


def plain_loop(requests, opening):
    """The sequential definition: one request at a time, in call order."""
    stock, out = dict(opening), {}
    for seq, product, qty in sorted(requests):
        before = stock.get(product)
        ok = before is not None and qty is not None and before >= qty
        if ok:
            stock[product] = before - qty
        out[seq] = (before, ok)
    return out


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-3, 12))), min_size=1, max_size=60),
    st.dictionaries(st.integers(0, 3), st.integers(0, 30)),
    st.integers(1, 7),
)
def test_fold_equals_plain_loop(requests, opening, batch_size):
    rows = [(seq, product, qty) for seq, (product, qty) in enumerate(requests)]
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    frame = pd.DataFrame({
        "request_seq": [r[0] for r in ordered],
        "product_id": [r[1] for r in ordered],
        "quantity": pd.array([r[2] for r in ordered], dtype="Int32"),
        "opening": pd.array([opening.get(r[1]) for r in ordered], dtype="Int32"),
    })
    batches = [frame.iloc[i:i + batch_size] for i in range(0, len(frame), batch_size)]
    got = pd.concat(list(fold_sorted_requests(iter(batches))))
    expect = plain_loop(rows, opening)
    for seq, before, ok in zip(got["request_seq"], got["stock_before"], got["accepted"]):
        exp_before, exp_ok = expect[seq]
        assert (None if pd.isna(before) else int(before)) == exp_before
        assert bool(ok) == exp_ok


def _catalogue():
    # Made-up catalogue, customers and sellers for the test.
    products = [(1, "Desk", Decimal("199.99"), Decimal("100.00"), 1),
                (2, "Lamp", Decimal("549.99"), Decimal("200.00"), 1),
                (3, "Chair", Decimal("249.99"), Decimal("90.00"), 1),
                (4, "Rug", Decimal("10.00"), Decimal("5.00"), 1),
                (5, None, Decimal("2.00"), Decimal("1.00"), 1)]
    return dict(
        categories=[(1, "Home")],
        customers=[(2, "A", "B", "Texas"), (3, "C", "D", "Ohio"), (4, "E", None, None)],
        sellers=[(5, "S5", "USA"), (6, "S6", "UK"), (7, "S7", "USA")],
        products=products,
        market_orders=[(100, DAY, 2, 5, "Completed")],
        order_items=[(1000, 100, 1, 1, Decimal("199.99"))],
    )


def _request(seq, order_id, customer, seller, item, product, qty):
    return (seq, DAY, STAMP + dt.timedelta(minutes=seq), order_id, customer, seller, item, product, qty)


def test_worked_examples(spark, make_tables, tmp_path):
    tables = _catalogue()
    tables["inventory"] = [(11, 1, 55, 1, DAY), (12, 2, 39, 1, DAY), (13, 3, 92, 1, DAY),
                           (14, 4, 10, 1, DAY), (15, 4, 3, 2, DAY), (16, 5, None, 1, DAY)]
    tables["sale_requests"] = [
        _request(1, 25000, 2, 5, 25001, 1, 40),
        _request(2, 25002, 4, 7, 25003, 3, 15),
        _request(3, 25001, 3, 6, 25002, 2, 20),
        # stock rows 10 and 3: accept 8 then refuse 5, accept 2; both rows fall together
        _request(4, 26000, 2, 5, 26001, 4, 8),
        _request(5, 26002, 2, 5, 26003, 4, 5),
        _request(6, 26004, 2, 5, 26005, 4, 2),
        _request(7, 26006, 2, 5, 26007, 5, 1),         # only a NULL stock row: unavailable
        _request(8, 100, 2, 5, 26009, 4, 1),           # order id already stored
        _request(9, 26010, 99, 5, 26011, 4, 0),        # unknown customer
        _request(10, 26000, 2, 5, 26013, 4, 0),        # order id owned by request 4
        _request(11, 26014, None, None, 26015, 9, 1),  # unknown product
        _request(11, 26014, None, None, 26015, 9, 1),  # re-delivered copy
    ]
    folder = make_tables(**tables)
    run = str(tmp_path / "posting-run")
    outcome = {r.request_seq: r for r in post_sales(spark, folder, out=run).collect()}
    assert len(outcome) == 11
    assert [outcome[s].status for s in range(1, 12)] == [
        "accepted", "accepted", "accepted", "accepted", "unavailable", "accepted", "unavailable",
        "duplicate_key", "invalid_reference", "duplicate_key", "unavailable"]
    assert outcome[1].total_sale == Decimal("7999.60")
    assert outcome[2].total_sale == Decimal("3749.85")
    assert outcome[3].total_sale == Decimal("10999.80")
    assert outcome[1].message == "Thank you for your purchase. Your order for Desk is confirmed."
    assert outcome[5].message == "Thank you for your information. The product Rug is not available at the moment."
    assert outcome[8].message is None and outcome[5].total_sale is None
    stock = {r.inventory_id: r.stock for r in spark.read.parquet(os.path.join(run, "inventory")).collect()}
    assert stock == {11: 15, 12: 19, 13: 77, 14: 0, 15: -7, 16: None}
    orders = spark.read.parquet(os.path.join(run, "new_market_orders"))
    assert sorted(r.order_id for r in orders.collect()) == [25000, 25001, 25002, 26000, 26004]
    assert orders.where(F.col("order_status").isNotNull()).count() == 0
    lines = {r.order_item_id: r.price_per_unit for r in spark.read.parquet(os.path.join(run, "new_order_items")).collect()}
    assert lines[25001] == Decimal("199.99") and len(lines) == 5
    assert os.path.exists(os.path.join(run, "_COMPLETE"))


def test_stream_equals_batch_across_restart(spark, make_tables, tmp_path):
    tables = _catalogue()
    tables["inventory"] = [(11, 1, 12, 1, DAY), (12, 1, 30, 2, DAY), (13, 2, 9, 1, DAY), (14, 3, 5, 1, DAY)]
    requests = [_request(s, 30000 + s, 2, 5, 40000 + s, 1 + s % 3, 1 + s % 4) for s in range(1, 41)]
    requests += [_request(41, 30001, 2, 5, 49999, 1, 1)]  # reuses an order id of an earlier request
    tables["sale_requests"] = requests
    folder = make_tables(**tables)
    batch = {tuple(r) for r in post_sales(spark, folder, out=str(tmp_path / "batch")).collect()}

    feed = tmp_path / "feed"
    feed.mkdir()
    schema = spark.read.parquet(os.path.join(folder, "sale_requests.parquet")).schema

    def land(part, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(feed / f"part={part}"))

    run = str(tmp_path / "stream")
    source = str(feed / "*")
    land(0, requests[:15])
    land(1, requests[10:25])  # overlaps: re-delivered copies of requests 11-15
    post_sales_stream(spark, folder, out=run, source=source, max_files_per_trigger=1)
    # stop, more input arrives, restart from the same checkpoint
    land(2, requests[25:])
    streamed = {tuple(r) for r in post_sales_stream(spark, folder, out=run, source=source,
                                                    max_files_per_trigger=1).collect()}
    assert streamed == batch
    alerts = stream_low_stock_alerts(spark, folder, out=str(tmp_path / "alerts"), below=10,
                                     source=source, max_files_per_trigger=2).collect()
    assert {r.inventory_id for r in alerts} <= {11, 12, 13, 14}
    for r in alerts:
        assert r.closing_stock < 10
        assert (r.alert_seq is None) == (r.opening_stock < 10)


def test_stream_matches_reference_on_split_feed(spark, data_root, tmp_path):
    import pyarrow.parquet as pq

    from compare import assert_same, duck_connection
    from souk.operators.posting import POST_SALES_SQL, STREAM_LOW_STOCK_ALERTS_SQL

    folder = os.path.join(data_root, "odd")
    feed = tmp_path / "feed"
    feed.mkdir()
    table = pq.read_table(os.path.join(folder, "sale_requests.parquet")).sort_by("received_at")
    parts = 3
    for i in range(parts):
        start, stop = i * table.num_rows // parts, (i + 1) * table.num_rows // parts
        pq.write_table(table.slice(start, stop - start), str(feed / f"part-{i}.parquet"))
        os.utime(feed / f"part-{i}.parquet", (1000 + i, 1000 + i))
    con = duck_connection(folder)
    outcomes = post_sales_stream(spark, folder, out=str(tmp_path / "s1"), source=str(feed), max_files_per_trigger=1)
    assert_same(outcomes, con, POST_SALES_SQL)
    alerts = stream_low_stock_alerts(spark, folder, out=str(tmp_path / "s2"), source=str(feed), max_files_per_trigger=1)
    assert_same(alerts, con, STREAM_LOW_STOCK_ALERTS_SQL)


def test_a_resumed_stream_does_not_read_the_history_again(spark, make_tables, tmp_path):
    """Taken ids are remembered: emptying the stored history between two runs frees none of them."""
    tables = _catalogue()
    tables["inventory"] = [(11, 1, 50, 1, DAY)]
    tables["market_orders"] = [(i, DAY, 2, 5, "Completed") for i in (-3, 0, 100, 1023, 1024, 5_000_000_000)]
    folder = make_tables(**tables)
    schema = spark.read.parquet(os.path.join(folder, "sale_requests.parquet")).schema
    feed, run = tmp_path / "feed", str(tmp_path / "run")

    def land(part, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(feed / f"part={part}"))

    land(0, [_request(1, 7000, 2, 5, 8000, 1, 1)])
    post_sales_stream(spark, folder, out=run, source=str(feed / "*"))
    for name in ("market_orders", "order_items"):
        spark.createDataFrame([], spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    taken = [-3, 0, 100, 1023, 1024, 5_000_000_000, 7000]
    free = [-4, 1, 1022, 1025, 5_000_000_001]
    land(1, [_request(10 + n, order, 2, 5, 8100 + n, 1, 1) for n, order in enumerate(taken + free)] + [_request(50, 7100, 2, 5, 1000, 1, 1)])
    found = {r.order_id: r.status for r in post_sales_stream(spark, folder, out=run, source=str(feed / "*")).where("request_seq > 1").collect()}
    assert found == {i: "duplicate_key" for i in taken} | {i: "accepted" for i in free} | {7100: "duplicate_key"}


def test_posting_steps_store_what_they_return(spark, make_tables, tmp_path):
    from souk.operators.posting import append_sales, decrement_inventory

    folder = make_tables(
        products=[(1, "Lamp", Decimal("2.50"), Decimal("1.00"), 1)],
        inventory=[(1, 1, 5, 1, DAY), (2, 1, 3, 2, DAY)],
        sale_requests=[(1, DAY, None, 70, 8, 9, 700, 1, 4), (2, DAY, None, 71, 8, 9, 701, 1, 4)],
    )
    sales = append_sales(spark, folder, out=str(tmp_path / "sales"))
    assert [(r.order_id, r.quantity, r.total_sale) for r in sales.collect()] == [(70, 4, Decimal("10.00"))]
    read = lambda run, name: [tuple(r) for r in spark.read.parquet(str(tmp_path / run / f"{name}.parquet")).collect()]
    assert read("sales", "market_orders") == [(70, DAY, 8, 9, None)]
    assert read("sales", "order_items") == [(700, 70, 1, 4, Decimal("2.50"))]
    decrement_inventory(spark, folder, out=str(tmp_path / "stock"))
    assert sorted(read("stock", "inventory")) == [(1, 1, 1, 1, DAY), (2, 1, -1, 2, DAY)]
    assert spark.read.parquet(f"{folder}/inventory.parquet").agg({"stock": "sum"}).first()[0] == 8
    assert spark.read.parquet(f"{folder}/market_orders.parquet").count() == 0
