"""Parquet source: the landed tables, each read with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one landed table under a root folder (`<root>/<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet")


# Tables whose columns this process has seen, as (Spark application, location).
_complete: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    The schema is given to the reader, so Spark never infers types; a Parquet
    column whose physical type does not fit the declared one fails the scan.
    Spark would fill a declared column that the files lack with NULL; that fails
    here instead. The files are looked at once per session, when the table is
    first read. Filters and projections on the result reach the Parquet scan.
    """
    path = table_path(root, name)
    seen = (spark.sparkContext.applicationId, path)
    if seen not in _complete:
        missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
        _complete.add(seen)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
