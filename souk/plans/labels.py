"""One spelling per label: 'U.S.A.', 'usa' and 'USA ' become the most frequent of them.

The distinct values of each label column are counted once and stored with
their standard spelling. The cleaned tables are the landed ones with these
spellings joined in.
"""

from __future__ import annotations

import os
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.common import DISTINCT_FACTS
from souk.plans.posting import mark_complete
from souk.session import fresh_run_folder
from souk.sources.parquet import table_path
from souk.tables import load

LABELS = {
    "categories": ["category_name"],
    "sellers": ["origin"],
    "customers": ["state"],
    "market_orders": ["order_status"],
    "payments": ["payment_status"],
    "shipments": ["shipping_providers", "delivery_status"],
}


def label_key(value: str) -> str:
    """What equal labels share: the letters and digits in composed Unicode, in lower case."""
    text = unicodedata.normalize("NFC", value).lower()
    return "".join(c for c in text if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def label_spellings(spark: SparkSession, path: str) -> DataFrame:
    """Every stored label value with its number of rows and the standard spelling of its label.

    The standard is the label's most frequent spelling without outer white
    space, ties to the first in code point order. A value without letters or
    digits keeps its text.
    """
    t = load(spark, path)
    counts = reduce(DataFrame.union, [
        t.table(table, *columns, by_order=False)
        .select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns])).alias("v"))
        .select(F.lit(table).alias("table_name"), "v.*").where("stored_value is not null")
        .groupBy("table_name", "column_name", "stored_value").agg(F.count("*").alias("row_count"))
        for table, columns in LABELS.items()])

    @F.pandas_udf("label string, spelling string")
    def read(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"label": values.map(label_key), "spelling": values.str.strip()})

    values = counts.withColumn("read", read("stored_value")).select("*", "read.*").drop("read")
    column = ["table_name", "column_name", "label"]
    standard = (
        values.where("label <> ''").groupBy(*column, "spelling").agg(F.sum("row_count").alias("n"))
        .groupBy(*column).agg(F.min(F.struct((-F.col("n")).alias("n"), "spelling")).alias("best"))
    )
    return values.join(standard, column, "left").select(
        "table_name", "column_name", "stored_value", F.coalesce("best.spelling", "stored_value").alias("standard_value"), "row_count")


def standardise_labels(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the six labelled tables with one spelling per label; return every stored value and its standard.

    The run folder (``out``, or a fresh one) holds ``label_spellings`` and the
    tables in the layout of a landed folder, whole-row copies once. Nothing
    else in them changes.
    """
    run = out or fresh_run_folder(spark, "standardise_labels")
    report = os.path.join(run, "label_spellings")
    label_spellings(spark, path).write.parquet(report)
    spellings = spark.read.parquet(report)
    t = load(spark, path)
    for table, columns in LABELS.items():
        rows = t.table(table, by_order=False)
        names = rows.columns
        for column in columns:
            # Few values in practice; Spark checks the stored size before it broadcasts them.
            changed = spellings.where((F.col("table_name") == table) & (F.col("column_name") == column)).where(
                "stored_value <> standard_value").select(F.col("stored_value").alias(column), "standard_value")
            rows = rows.join(changed, column, "left").withColumn(column, F.coalesce("standard_value", column)).drop("standard_value")
        rows.select(*names).write.parquet(table_path(run, table))
    mark_complete(spark, run)
    return spellings


STANDARDISE_LABELS_SQL = f"""
WITH {DISTINCT_FACTS},
v AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS stored_value, count(*) AS row_count "
    f"FROM (SELECT DISTINCT * FROM {table}) WHERE {column} IS NOT NULL GROUP BY {column}"
    for table, columns in LABELS.items() for column in columns
) + r"""),
k AS (SELECT *, regexp_replace(lower(nfc_normalize(stored_value)), '[^\p{L}\p{Nd}]', '', 'g') AS label,
             regexp_replace(stored_value, '^\s+|\s+$', '', 'g') AS spelling FROM v),
s AS (SELECT table_name, column_name, label, spelling,
             row_number() OVER (PARTITION BY table_name, column_name, label ORDER BY sum(row_count) DESC, spelling) AS nth
      FROM k WHERE label <> '' GROUP BY 1, 2, 3, 4)
SELECT k.table_name, k.column_name, stored_value, coalesce(s.spelling, stored_value) AS standard_value, row_count
FROM k LEFT JOIN s ON s.table_name = k.table_name AND s.column_name = k.column_name AND s.label = k.label AND s.nth = 1
"""
