"""Export the top-customers-by-state report as an outline file.

The file starts with a header line, then for each state (ascending, a NULL
state last and shown empty) a line naming the state followed by its ranked
customers (by rank, then name), and ends with a grand-total line summing all
ranks. The report is stored first; line numbers come from a distributed row
numbering of the outline's sort key, and only the final, report-sized file is
written by one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.ranking import row_number_global
from souk.operators.customers import TOP_CUSTOMERS_BY_STATE_SQL, top_customers_by_state
from souk.session import fresh_run_folder
from souk.sources.csv import write_csv

HEADER = ("State", "Customer Name", "Rank per State")
TOTAL_LABEL = "Grand Total"


def outline_lines(report: DataFrame) -> DataFrame:
    """The outline's lines (line_no, state, customer_name, rank_text) from a ranked report."""
    states = report.select("state").distinct().select(
        "state", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("rank"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("cid"),
        F.coalesce(F.col("state"), F.lit("")).alias("state_text"),
        F.lit("").alias("customer_text"), F.lit("").alias("rank_text"),
    )
    people = report.select(
        "state", F.lit(1).alias("kind"), "rank", F.col("customer_name").alias("name"), F.col("customer_id").alias("cid"),
        F.lit("").alias("state_text"), F.col("customer_name").alias("customer_text"),
        F.col("rank").cast("string").alias("rank_text"),
    )
    order = [F.col("state").asc_nulls_last(), F.col("kind"), F.col("rank"), F.col("name"), F.col("cid")]
    numbered = row_number_global(states.unionByName(people), order, "position", total="lines")
    body = numbered.select(
        (F.col("position") + 1).alias("line_no"), F.col("state_text").alias("state"),
        F.col("customer_text").alias("customer_name"), "rank_text",
    )
    total = numbered.agg(
        F.max("lines").alias("lines"), F.sum(F.when(F.col("kind") == 1, F.col("rank"))).alias("rank_sum")
    ).select(
        (F.coalesce(F.col("lines"), F.lit(0)) + 2).cast("long").alias("line_no"), F.lit(TOTAL_LABEL).alias("state"),
        F.lit("").alias("customer_name"), F.coalesce(F.col("rank_sum").cast("string"), F.lit("0")).alias("rank_text"),
    )
    spark = report.sparkSession
    header = spark.createDataFrame([(1, *HEADER)], "line_no long, state string, customer_name string, rank_text string")
    return header.unionByName(body).unionByName(total)


def export_ranked_outline(spark: SparkSession, path: str, out: str | None = None, n: int = 5) -> DataFrame:
    """Store the top-``n``-customers-by-state report, write its outline CSV, return the outline lines."""
    run = out or fresh_run_folder(spark, "export_ranked_outline")
    top_customers_by_state(spark, path, n).write.parquet(os.path.join(run, "report"))
    report = spark.read.parquet(os.path.join(run, "report"))
    lines = outline_lines(report)
    lines.write.parquet(os.path.join(run, "lines"))
    stored = spark.read.parquet(os.path.join(run, "lines"))
    write_csv(stored, os.path.join(run, "outline"), order="line_no")
    return stored


EXPORT_RANKED_OUTLINE_SQL = f"""
WITH rep AS ({TOP_CUSTOMERS_BY_STATE_SQL}),
body AS (SELECT DISTINCT state AS s, 0 AS kind, CAST(NULL AS BIGINT) AS rk, CAST(NULL AS VARCHAR) AS nm,
                coalesce(state, '') AS st, '' AS cn, '' AS rt FROM rep
         UNION ALL
         SELECT state, 1, rank, customer_name, '', customer_name, CAST(rank AS VARCHAR) FROM rep),
num AS (SELECT row_number() OVER (ORDER BY s ASC NULLS LAST, kind, rk, nm) + 1 AS line_no, st, cn, rt FROM body)
SELECT CAST(1 AS BIGINT) AS line_no, 'State' AS state, 'Customer Name' AS customer_name, 'Rank per State' AS rank_text
UNION ALL
SELECT CAST(line_no AS BIGINT), st, cn, rt FROM num
UNION ALL
SELECT CAST((SELECT count(*) FROM body) + 2 AS BIGINT), 'Grand Total', '', CAST(coalesce(sum(rank), 0) AS VARCHAR)
FROM rep
"""
