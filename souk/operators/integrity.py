"""Integrity checks that stand in for the schema's key, reference and length constraints.

Parquet tables cannot enforce constraints, so each one becomes a job:

* primary keys: per table, key values that are NULL or carried by two or more rows;
* foreign keys: per reference, non-NULL values absent from the parent's key column;
* text limits: values longer than the declared limit, in Unicode code points.

Keys are nearly all different, so they are shuffled as they are and counted once.
References are folded to one row per value before the anti join, and the length
check shuffles only violating rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.schema import FOREIGN_KEYS, PRIMARY_KEYS, RETAIL_TABLES, TEXT_LIMITS
from souk.session import spread
from souk.tables import load


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    """Key values of the nine retail tables that are NULL or occur on more than one row."""
    t = load(spark, path)
    parts = []
    for name in RETAIL_TABLES:
        key = PRIMARY_KEYS[name]
        counts = spread(t.raw(name).select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        bad = counts.where(F.col(key).isNull() | (F.col("row_count") >= 2))
        parts.append(bad.select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            F.col(key).cast("bigint").alias("key_value"), F.col("row_count").cast("bigint"),
        ))
    return _union(parts)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{PRIMARY_KEYS[name]}' AS key_column, "
    f"CAST({PRIMARY_KEYS[name]} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {name} GROUP BY {PRIMARY_KEYS[name]} HAVING {PRIMARY_KEYS[name]} IS NULL OR count(*) >= 2"
    for name in RETAIL_TABLES
)


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """Non-NULL reference values that match no key of the parent table, with their row counts."""
    t = load(spark, path)
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        counts = (
            t.raw(child).select(column).where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        )
        keys = spread(t.raw(parent).select(F.col(PRIMARY_KEYS[parent]).alias(column)), column)
        orphans = counts.join(keys, column, "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(column).cast("bigint").alias("orphan_value"), F.col("row_count").cast("bigint"),
        ))
    return _union(parts)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{column}' AS column_name, CAST({column} AS BIGINT) AS orphan_value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {child} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {PRIMARY_KEYS[parent]} FROM {parent} "
    f"WHERE {PRIMARY_KEYS[parent]} IS NOT NULL) GROUP BY {column}"
    for child, column, parent in FOREIGN_KEYS
)


def _length_violations(spark: SparkSession, path: str) -> DataFrame:
    """table_name, column_name, key, length, rows: one row per key whose text exceeds the limit."""
    t = load(spark, path)
    parts = []
    for table, column, limit in TEXT_LIMITS:
        key = PRIMARY_KEYS[table]
        size = F.length(column)
        over = t.raw(table).select(key, column).where(size > limit)
        per_key = over.groupBy(key).agg(F.max(size).alias("length"), F.count(F.lit(1)).alias("rows"))
        parts.append(per_key.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).cast("bigint").alias("key_value"), F.col("length").cast("int"), F.col("rows").cast("bigint"),
        ))
    return _union(parts)


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Text values longer than their column's declared limit, one row per table, column and key."""
    return _length_violations(spark, path).drop("rows")


CHECK_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({PRIMARY_KEYS[table]} AS BIGINT) AS key_value, "
    f"CAST(max(length({column})) AS INTEGER) AS length FROM {table} WHERE length({column}) > {limit} "
    f"GROUP BY {PRIMARY_KEYS[table]}"
    for table, column, limit in TEXT_LIMITS
)


def violation_report(spark: SparkSession, path: str) -> DataFrame:
    """The three checks as one report: table_name, check, column_name, value (text), count."""
    pk = check_primary_keys(spark, path).select(
        "table_name", F.lit("primary_key").alias("check"), F.col("key_column").alias("column_name"),
        F.col("key_value").cast("string").alias("value"), F.col("row_count").alias("count"),
    )
    fk = check_foreign_keys(spark, path).select(
        "table_name", F.lit("foreign_key").alias("check"), "column_name",
        F.col("orphan_value").cast("string").alias("value"), F.col("row_count").alias("count"),
    )
    ln = _length_violations(spark, path).select(
        "table_name", F.lit("length").alias("check"), "column_name",
        F.col("key_value").cast("string").alias("value"), F.col("rows").alias("count"),
    )
    return _union([pk, fk, ln])


VIOLATION_REPORT_SQL = f"""
SELECT table_name, 'primary_key' AS "check", key_column AS column_name, CAST(key_value AS VARCHAR) AS value,
       row_count AS count FROM ({CHECK_PRIMARY_KEYS_SQL})
UNION ALL
SELECT table_name, 'foreign_key', column_name, CAST(orphan_value AS VARCHAR), row_count FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL
SELECT table_name, 'length', column_name, CAST(key_value AS VARCHAR), rows FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {PRIMARY_KEYS[table]} AS key_value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM {table} WHERE length({column}) > {limit} GROUP BY {PRIMARY_KEYS[table]}"
    for table, column, limit in TEXT_LIMITS
) + ")"
