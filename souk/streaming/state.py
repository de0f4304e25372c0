"""Running a query whose state is kept by key."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
KEYED_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_end(stream: DataFrame, step: Callable[[DataFrame, int], None], run: str) -> None:
    """Pass every micro-batch of ``stream`` to ``step`` until the available input is done.

    Progress and state lie under ``run``; another call with the same folder resumes there.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    # A query takes its settings when it starts.
    conf.set(STATE_STORE, KEYED_STORE)
    try:
        query = stream.writeStream.foreachBatch(step).option("checkpointLocation", os.path.join(run, "checkpoint")).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
