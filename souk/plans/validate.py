"""Validate all retail tables in one job: report violations, set offending rows aside.

Outputs under one run folder:

* ``violations``: the key, reference and length report (see ``operators.integrity``);
* ``quarantine/<table>``: rows whose key is NULL, whose key repeats with
  differing content, or whose reference is an orphan, as landed;
* ``clean/<table>``: every other row, whole-row copies once;
* ``conflicts/<table>``: keys that repeat with differing content;
* ``_COMPLETE`` last.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.integrity import VIOLATION_REPORT_SQL, violation_report
from souk.plans.posting import mark_complete
from souk.schema import FACT_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, RETAIL_TABLES
from souk.session import fresh_run_folder, spread
from souk.tables import load


def violating(violations: DataFrame, table: str, check: str, column: str) -> DataFrame:
    """The reported values of one check on one column, each once, under the column's name."""
    return violations.where((F.col("table_name") == table) & (F.col("check") == check) & (F.col("column_name") == column)).select(
        F.col("value").cast("bigint").alias(column)).where(F.col(column).isNotNull())


def conflicting_keys(raw: DataFrame, repeated: DataFrame, key: str) -> DataFrame:
    """Those of the ``repeated`` keys whose rows are not all copies of one another."""
    versions = raw.join(repeated, key, "left_semi").distinct().groupBy(key).count()
    return versions.where(F.col("count") > 1).select(key)


def validate_retail_tables(spark: SparkSession, path: str, out: str | None = None, parallel_jobs: int = 4) -> DataFrame:
    """Report every violation, write quarantined and clean tables, and return the report.

    Rows are set aside by the stored report: only the few offending values are
    joined, never the parent tables, and Spark can split a hot value's rows.
    ``parallel_jobs`` tables are written at a time.
    """
    run = out or fresh_run_folder(spark, "validate_retail_tables")
    violation_report(spark, path).write.parquet(os.path.join(run, "violations"))
    violations = spark.read.parquet(os.path.join(run, "violations"))
    t = load(spark, path)

    def split(table: str) -> None:
        key, raw = PRIMARY_KEYS[table], t.raw(table)
        conflicts = os.path.join(run, "conflicts", table)
        conflicting_keys(raw, violating(violations, table, "primary_key", key), key).write.parquet(conflicts)
        offending = [spark.read.schema(raw.select(key).schema).parquet(conflicts)] + [
            violating(violations, table, "foreign_key", column) for child, column, _ in FOREIGN_KEYS if child == table]
        clean, flagged, bad = raw.where(F.col(key).isNotNull()), raw, F.col(key).isNull()
        for i, values in enumerate(offending):
            column, mark = values.columns[0], f"_bad_{i}"
            clean = clean.join(values, column, "left_anti")
            flagged = flagged.join(values.withColumn(mark, F.lit(True)), column, "left")
            bad = bad | F.col(mark).isNotNull()
        flagged.where(bad).select(*raw.columns).write.parquet(os.path.join(run, "quarantine", table))
        # Rows kept share a key only when they are copies, so one row per key is the distinct set.
        kept = clean.select(*raw.columns)
        (spread(kept, key) if table in FACT_TABLES else kept).dropDuplicates([key]).write.parquet(os.path.join(run, "clean", table))

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        list(pool.map(split, RETAIL_TABLES))
    mark_complete(spark, run)
    return violations


# The report part of the job, as reference SQL over the landed tables.
VALIDATE_RETAIL_TABLES_SQL = VIOLATION_REPORT_SQL
