"""Shared fixtures: one local Spark session, the test-data folder, hand-built table folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from souk.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "souk-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own checkpoint folder; a cluster names a shared one.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture
def make_tables(spark, tmp_path):
    """Write hand-built tables (name -> list of row tuples) as a landed folder; others are empty."""
    from souk.schema import SCHEMAS

    def build(**rows):
        folder = tmp_path / "tables"
        for name, schema in SCHEMAS.items():
            data = rows.get(name, [])
            spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return build
