"""Loading, building, validation, export, publication, forecast and estimation jobs."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from souk.operators.customers import approx_unique_customers
from souk.operators.forecast import demand_forecast_for_restock, ewma_weights
from souk.plans.build import build_retail_tables
from souk.plans.outline import export_ranked_outline
from souk.plans.publish import BUSINESS_REPORTS, publish_insight_reports
from souk.plans.validate import validate_retail_tables
from souk.sources.csv import load_csv

D = dt.date
M = Decimal


def test_csv_with_bom_crlf_and_renamed_header(spark, tmp_path):
    # Made-up customers for the test, written with a byte-order mark and CRLF line ends.
    text = "﻿Customer ID,First Name,Last Name,State\r\n1,Ann,O’Neil,Texas\r\n2,Zoë,Smith,Ohio"
    path = tmp_path / "customers.csv"
    path.write_bytes(text.encode("utf-8"))
    rows = [tuple(r) for r in load_csv(spark, str(path), "customers").collect()]
    assert rows == [(1, "Ann", "O’Neil", "Texas"), (2, "Zoë", "Smith", "Ohio")]


def test_build_stores_once_registers_and_buckets(spark, make_tables, tmp_path):
    folder = make_tables(
        market_orders=[(1, D(2024, 1, 1), 1, 1, "Completed")] * 2 + [(2, D(2024, 1, 2), 1, 1, "Completed")],
        order_items=[(10, 1, 1, 2, M("1.50"))] * 3 + [(11, 2, 1, None, M("2.00"))],
    )
    lines = build_retail_tables(spark, folder, out=str(tmp_path / "store"), buckets=4, database="shop")
    got = {r.order_item_id: r.total_sale for r in lines.collect()}
    assert got == {10: M("3.00"), 11: None}
    assert spark.table("shop.market_orders").count() == 2
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark.table("shop.order_items").join(spark.table("shop.market_orders"), "order_id")._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan


def test_validate_reports_and_quarantines(spark, make_tables, tmp_path):
    # Made-up rows with planted violations: a repeated key, a conflicting repeat, an orphan, a long name.
    folder = make_tables(
        customers=[(1, "Ann", "Lee", "Texas"), (2, "Bob", "Lee", "Ohio"),
                   (3, "Averyveryverylongfirstname", "X", "Ohio")],
        sellers=[(1, "S1", "USA")],
        market_orders=[(1, D(2024, 1, 1), 1, 1, "Completed"), (1, D(2024, 1, 1), 1, 1, "Completed"),
                       (2, D(2024, 1, 1), 99, 1, "Completed"),  # orphan customer
                       (3, D(2024, 1, 1), 2, 1, "Done"), (3, D(2024, 1, 1), 2, 1, "Completed"),  # conflicting repeat
                       (4, D(2024, 1, 1), None, 1, "Completed")],  # NULL reference is valid
    )
    run = str(tmp_path / "validate")
    report = {(r.table_name, r.check, r.column_name, r.value): r["count"]
              for r in validate_retail_tables(spark, folder, out=run).collect()}
    assert report == {
        ("market_orders", "primary_key", "order_id", "1"): 2,
        ("market_orders", "primary_key", "order_id", "3"): 2,
        ("market_orders", "foreign_key", "customer_id", "99"): 1,
        ("customers", "length", "first_name", "3"): 1,
    }
    quarantined = sorted(r.order_id for r in spark.read.parquet(os.path.join(run, "quarantine", "market_orders"))
                         .collect())
    clean = sorted(r.order_id for r in spark.read.parquet(os.path.join(run, "clean", "market_orders")).collect())
    assert quarantined == [2, 3, 3] and clean == [1, 4]
    assert os.path.exists(os.path.join(run, "_COMPLETE"))


def test_outline_file(spark, make_tables, tmp_path):
    folder = make_tables(
        customers=[(1, "Ann", "Lee", "Texas"), (2, "Bob", None, "Texas"), (3, "Cy", "Zed", None)],
        market_orders=[(1, D(2024, 1, 1), 1, 1, "Completed"), (2, D(2024, 1, 1), 2, 1, "Completed"),
                       (3, D(2024, 1, 1), 3, 1, "Completed")],
        order_items=[(10, 1, 1, 1, M("5.00")), (11, 1, 1, 1, M("5.00")), (12, 2, 1, 1, M("9.00")),
                     (13, 3, 1, 1, M("1.00"))],
    )
    run = str(tmp_path / "outline")
    lines = [tuple(r) for r in export_ranked_outline(spark, folder, out=run).orderBy("line_no").collect()]
    assert lines == [
        (1, "State", "Customer Name", "Rank per State"),
        (2, "Texas", "", ""), (3, "", "Ann Lee", "1"), (4, "", "Bob ", "2"),
        (5, "", "", ""), (6, "", "Cy Zed", "1"),
        (7, "Grand Total", "", "4"),
    ]
    files = [f for f in os.listdir(os.path.join(run, "outline")) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(run, "outline", files[0]), encoding="utf-8").read().splitlines()
    assert text[0] == "State,Customer Name,Rank per State" and text[-1] == "Grand Total,,4"


def test_publish_writes_every_report(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "published")
    summary = {r.report: r for r in publish_insight_reports(spark, folder, out=out, report_date="2024-12-31").collect()}
    assert set(summary) == set(BUSINESS_REPORTS)
    for name, row in summary.items():
        assert row.location.endswith(os.path.join(name, "report_date=2024-12-31"))
        assert spark.read.parquet(row.location).count() == row.rows


def test_forecast_matches_brute_force(spark, make_tables):
    as_of = D(2024, 12, 31)
    orders, lines, expect_units = [], [], {}
    line_id = 0
    for week, units in [(0, 10), (1, 4), (3, 7), (11, 2), (12, 50)]:  # week 12 is outside the window
        day = as_of - dt.timedelta(days=7 * week + 2)
        orders.append((100 + week, day, 1, 1, "Completed"))
        line_id += 1
        lines.append((line_id, 100 + week, 1, units, M("1.00")))
        if week < 12:
            expect_units[week] = units
    orders.append((200, as_of, 1, 1, "Cancelled"))
    lines.append((999, 200, 1, 1000, M("1.00")))  # cancelled demand is ignored
    folder = make_tables(
        products=[(1, "P1", M("1.00"), M("0.50"), None), (2, "P2", M("1.00"), M("0.50"), None)],
        inventory=[(1, 1, 20, 1, as_of), (2, 1, 5, 2, as_of), (3, 2, 8, 1, as_of)],
        market_orders=orders, order_items=lines,
    )
    got = {r.product_id: r for r in demand_forecast_for_restock(spark, folder, as_of="2024-12-31").collect()}
    weights = ewma_weights(12, 0.3)
    level = sum(weights[w] * u for w, u in expect_units.items())
    mean = sum(expect_units.values()) / 12
    spread = math.sqrt(sum(u * u for u in expect_units.values()) / 12 - mean * mean)
    assert math.isclose(got[1].weekly_demand, level, rel_tol=1e-9)
    assert math.isclose(got[1].demand_std, spread, rel_tol=1e-9)
    assert got[1].stock_on_hand == 25
    assert got[1].reorder_quantity == max(0, math.ceil(4 * level + 1.65 * 2 * spread - 25))
    assert got[2].weekly_demand == 0 and got[2].reorder_quantity == 0 and got[2].weeks_of_cover is None


def test_approx_distinct_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    estimate = approx_unique_customers(spark, folder).first()[0]
    exact = duckdb.sql(
        f"SELECT count(DISTINCT customer_id) FROM read_parquet('{folder}/market_orders.parquet')"
    ).fetchall()[0][0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_reports_run_on_a_built_store(spark, data_root, tmp_path):
    from compare import normalise
    from souk.operators import customers, fulfilment
    from souk.operators.common import order_lines
    from souk.tables import load

    landed = os.path.join(data_root, "odd")
    store = str(tmp_path / "store")
    build_retail_tables(spark, landed, out=store, buckets=8)
    assert load(spark, landed).deduplicate and not load(spark, store).deduplicate
    for report in (customers.top_customers_by_state, fulfilment.amount_paid_per_order, customers.classify_customers):
        assert normalise(report(spark, store).collect()) == normalise(report(spark, landed).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = order_lines(load(spark, store), "customer_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_build_from_csv_and_fail_on_bad_values(spark, make_tables, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from souk.schema import SCHEMAS

    folder = make_tables(order_items=[(10, 1, 1, 2, M("1.50")), (10, 1, 1, 2, M("1.50"))])
    csv_root = tmp_path / "csv"
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        df.coalesce(1).write.option("header", True).csv(str(csv_root / f"{name}.csv"))
    lines = build_retail_tables(spark, str(csv_root), out=str(tmp_path / "store"), source_format="csv")
    assert [(r.order_item_id, r.total_sale) for r in lines.collect()] == [(10, M("3.00"))]
    # A made-up line whose quantity is not a number must fail the job, not become NULL.
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "order_items.csv").write_text("order_item_id,order_id,product_id,quantity,price_per_unit\n1,1,1,two,1.00\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_csv(spark, str(bad / "order_items.csv"), "order_items").collect()


def test_publish_never_replaces_a_published_date(spark, data_root, tmp_path):
    import pytest

    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "published")
    publish_insight_reports(spark, folder, out=out, report_date="2024-12-30")
    with pytest.raises(FileExistsError):
        publish_insight_reports(spark, folder, out=out, report_date="2024-12-30")
    assert publish_insight_reports(spark, folder, out=out, report_date="2024-12-31").count() == len(BUSINESS_REPORTS)


def test_build_writes_one_file_per_bucket_and_replaces_nothing(spark, data_root, make_tables, tmp_path):
    import glob

    import pytest
    from pyspark.errors import PySparkException

    landed, store = os.path.join(data_root, "sf0.01"), str(tmp_path / "store")
    build_retail_tables(spark, landed, out=store, buckets=4, database="once")
    files = glob.glob(os.path.join(store, "order_items.parquet", "*.parquet"))
    # Rows without an order id all belong to one bucket but are written by every task.
    assert len(files) <= 2 * 4 - 1
    with pytest.raises(PySparkException):
        build_retail_tables(spark, landed, out=str(tmp_path / "other"), buckets=4, database="once")
    small = make_tables(categories=[(1, "Made up")])
    with pytest.raises(PySparkException):
        build_retail_tables(spark, landed, out=small)
    assert spark.read.parquet(os.path.join(small, "categories.parquet")).count() == 1


def test_absent_column_fails_the_read(spark, data_root, tmp_path):
    import pytest

    from souk.operators.fulfilment import next_day_deliveries

    spark.read.parquet(os.path.join(data_root, "odd", "shipments.parquet")).drop("delivery_date").write.parquet(
        str(tmp_path / "shipments.parquet"))
    with pytest.raises(ValueError, match="delivery_date"):
        next_day_deliveries(spark, str(tmp_path))


def test_publishing_follows_the_date_and_resumes(spark, data_root, tmp_path, monkeypatch):
    import pytest

    from souk.plans import publish

    folder, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "published")
    chosen = {name: BUSINESS_REPORTS[name] for name in ("monthly_sales_trend", "revenue_decline")}

    def failing(*_, **__):
        raise RuntimeError("lost")

    monkeypatch.setattr(publish, "BUSINESS_REPORTS", {**chosen, "revenue_decline": failing})
    with pytest.raises(RuntimeError):
        publish_insight_reports(spark, folder, out=out, report_date="2023-06-30", parallel_jobs=1)
    monkeypatch.setattr(publish, "BUSINESS_REPORTS", chosen)
    assert publish_insight_reports(spark, folder, out=out, report_date="2023-06-30").count() == 2
    publish_insight_reports(spark, folder, out=out, report_date="2022-02-15")
    months = [{(r.year, r.month) for r in spark.read.parquet(f"{out}/monthly_sales_trend/report_date={day}").collect()}
              for day in ("2023-06-30", "2022-02-15")]
    assert min(months[0]) == (2022, 7) and max(months[0]) == (2023, 6)
    assert min(months[1]) == (2021, 3) and max(months[1]) == (2022, 2)
    assert "total_sale_2021" in spark.read.parquet(f"{out}/revenue_decline/report_date=2023-06-30").columns
