"""CSV source and sink for the marketplace tables.

Files are read with the table's declared schema, bound by position, so a
header whose names differ from the schema (``Customer ID``) still loads; a
byte-order mark, CRLF line ends and non-ASCII text load unchanged. A value
that does not fit its column fails the read (``FAILFAST``) instead of
becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.schema import SCHEMAS


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed CSV file or folder into ``table``'s declared schema."""
    return (
        spark.read.schema(SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("multiLine", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, order: str, header: bool = False) -> None:
    """Write ``df`` without its ``order`` column as one CSV file in that order, text unchanged.

    For small exports such as outlines: one task sorts and writes all lines.
    """
    lines = df.coalesce(1).sortWithinPartitions(order).drop(order)
    lines.write.options(header=header, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).mode(
        "errorifexists").csv(path)
