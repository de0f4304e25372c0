"""A profile of every column of the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from souk.schema import SCHEMAS
from souk.tables import load


def _as_text(value: Column, kind: DataType) -> Column:
    """The value as text; times always with six decimals."""
    text = value.cast("string")
    if isinstance(kind, TimestampNTZType):
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return text


def column_profile(rows: DataFrame, table: str, column: str) -> DataFrame:
    """One row about one column: rows, gaps, different values, range, and the most common value."""
    # A value that most rows hold is counted where the rows lie, before any of them moves.
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    # The smallest of the most frequent values.
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))
    kind = rows.schema[column].dataType
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), F.min("value").alias("low"), F.max("value").alias("high"), top.alias("top"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "null_count", "distinct_count",
        _as_text(F.col("low"), kind).alias("min_value"), _as_text(F.col("high"), kind).alias("max_value"),
        _as_text(F.col("top.value"), kind).alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))


def profile_retail_tables(spark: SparkSession, path: str) -> DataFrame:
    """One row per table and column, over the rows as landed, copies included.

    Each column is scanned by itself, which for Parquet reads every byte once.
    """
    t = load(spark, path)
    return reduce(DataFrame.union, [column_profile(t.raw(table), table, column) for table, schema in SCHEMAS.items() for column in schema.names])


def _profile_sql(table: str, column: str, timed: bool) -> str:
    text = "strftime({0}, '%Y-%m-%d %H:%M:%S.%f')" if timed else "CAST({0} AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count, {text.format(f'min({column})')} AS min_value, {text.format(f'max({column})')} AS max_value,
       (SELECT {text.format(column)} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC LIMIT 1), 0) AS top_count
FROM {table}"""


PROFILE_RETAIL_TABLES_SQL = " UNION ALL ".join(
    _profile_sql(table, field.name, isinstance(field.dataType, TimestampNTZType)) for table, schema in SCHEMAS.items() for field in schema)
