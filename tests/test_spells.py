"""Buying spells: against reference SQL, and in batches that arrive in any order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from compare import assert_same, duck_connection

from souk.streaming.spells import STREAM_BUYING_SPELLS_SQL, stream_buying_spells


def test_late_and_repeated_requests_change_nothing(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(folder, "sale_requests.parquet")).sort_by("received_at")
    feed, run = tmp_path / "feed", str(tmp_path / "run")
    feed.mkdir()
    # Every third request comes first, the others later, some of them twice.
    for step, rows in enumerate((range(0, table.num_rows, 3), range(0, table.num_rows, 2), range(1, table.num_rows, 2))):
        pq.write_table(table.take(list(rows)), str(feed / f"part-{step}.parquet"))
        found = stream_buying_spells(spark, folder, out=run, source=str(feed))
    assert_same(found, duck_connection(folder), STREAM_BUYING_SPELLS_SQL)


def test_whole_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(stream_buying_spells(spark, folder), duck_connection(folder), STREAM_BUYING_SPELLS_SQL)
