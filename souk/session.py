"""Spark session settings and the shared run folder.

Jobs that write (table builds, validation, sale posting, exports) place their
output under a fresh folder inside the cluster's shared checkpoint directory,
``spark.checkpoint.dir``. The library reads that setting from the session and
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the reports are designed around: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "souk", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    Raises when the session names none: output must land on storage every
    executor and the driver share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root


def fresh_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint directory."""
    return os.path.join(checkpoint_root(spark), "souk-runs", f"{job}-{uuid.uuid4().hex}")


def spread(rows: DataFrame, *columns: str, times: int = 1) -> DataFrame:
    """Cluster ``rows`` by ``columns`` over ``times`` the session's shuffle partitions.

    Without a number of partitions, adaptive execution merges them up to a size in compressed bytes. Ids compress so
    well that tens of millions of them would then meet in the memory of one task.
    """
    return rows.repartition(times * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *columns)


def store(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` once to the shared checkpoint folder and go on from the stored copy.

    Later steps then survive the loss of an executor without redoing the work
    above, and Spark knows the size of what it joins. It also deals both sides of a
    join out anew, which lets adaptive execution split a key that holds very many rows.
    """
    path = fresh_run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
