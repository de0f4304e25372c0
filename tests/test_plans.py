"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import os
import re

import pytest

from souk.operators import customers, fulfilment, integrity, products, sellers
from souk.operators.common import order_lines
from souk.tables import load

REPORT_MODULES = [customers, sellers, products, fulfilment, integrity]
REPORTS = sorted(
    (m.__name__.rsplit(".", 1)[1], name)
    for m in REPORT_MODULES for name in dir(m) if hasattr(m, name.upper() + "_SQL")
)
BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in REPORT_MODULES}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("module_name,name", REPORTS)
def test_reports_stay_in_the_jvm_and_avoid_products(spark, folder, module_name, name):
    plan = plan_of(getattr(BY_NAME[module_name], name)(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    if name != "category_seller_pairs":
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_date_range_reaches_the_scan(spark, folder):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_of(fulfilment.monthly_sales_trend(spark, folder))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(order_date,2023-08-01)" in plan and "LessThanOrEqual(order_date,2024-07-30)" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(products.top_selling_products(spark, folder))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    lines_schema = [s for s in schemas if "quantity" in s][0]
    assert lines_schema == "order_item_id:bigint,product_id:bigint,quantity:int,price_per_unit:decimal(12,2)"


def test_lines_join_orders_with_one_shuffle_per_side(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(order_lines(load(spark, folder), "customer_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning(order_id") == 2
    assert plan.count("Exchange") == 2


def test_global_rank_is_range_partitioned(spark, folder, monkeypatch):
    from souk.functions import ranking

    stored, materialize = [], ranking.materialize
    monkeypatch.setattr(ranking, "materialize", lambda df: stored.append(plan_of(df)) or materialize(df))
    customers.customer_lifetime_value(spark, folder)
    assert any("rangepartitioning" in plan for plan in stored)
