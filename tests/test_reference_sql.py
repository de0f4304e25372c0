"""Every query that has reference SQL matches it, on the odd-rows tables and at the smallest scale.

The odd-rows copy carries NULLs, whole-row copies and repeated keys; the
reference SQL states each result over the landed tables directly.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_connection
from souk.operators import baskets, customers, explore, fulfilment, integrity, posting, products, retention, sellers

MODULES = [customers, sellers, products, fulfilment, explore, integrity, posting, baskets, retention]

PAIRS = sorted(
    (module.__name__.rsplit(".", 1)[1], name)
    for module in MODULES
    for name in dir(module)
    if callable(getattr(module, name, None)) and hasattr(module, name.upper() + "_SQL")
)
BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


def test_pairs_found():
    assert len(PAIRS) > 70


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("module_name,name", PAIRS)
def test_matches_reference(spark, data_root, folder_name, module_name, name):
    folder = os.path.join(data_root, folder_name)
    module = BY_NAME[module_name]
    df = getattr(module, name)(spark, folder)
    # The odd-rows tables are large enough that every query has rows there.
    assert_same(df, duck_connection(folder), getattr(module, name.upper() + "_SQL"),
                allow_empty=folder_name != "odd" or name == "inactive_sellers")
