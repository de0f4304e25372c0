"""Column profiles against reference SQL, and on columns without values."""

from __future__ import annotations

import os

import pytest
from compare import assert_same, duck_connection

from souk.operators.profile import PROFILE_RETAIL_TABLES_SQL, profile_retail_tables


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_equals_reference(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    assert_same(profile_retail_tables(spark, folder), duck_connection(folder), PROFILE_RETAIL_TABLES_SQL)


def test_gaps_and_ties(spark, make_tables):
    folder = make_tables(sellers=[(1, "b", None), (2, "a", None), (3, "b", None), (4, "a", None), (5, None, None)])
    rows = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in profile_retail_tables(spark, folder).collect()}
    assert rows["sellers", "seller_name"] == (5, 1, 2, "a", "b", "a", 2)
    assert rows["sellers", "origin"] == (5, 5, 0, None, None, None, 0)
    assert rows["products", "price"] == (0, 0, 0, None, None, None, 0)
