"""A live count per hour of sales made and sales missed, kept while requests post from the stream.

Each micro-batch stores what it adds to its hours in a folder named by its
batch id. A replayed micro-batch writes the same folder again, so a restart
counts nothing twice, and an hour's figures are the sums over these folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.expressions import line_amount, money
from souk.operators.posting import POSTING_CHECK_CTES, posting_walk_ctes
from souk.session import fresh_run_folder
from souk.streaming.posting import StreamPosting, run_posting_stream


# The clock hour of arrival as stored. date_trunc would pass through the session's time zone, which may skip an hour.
HOUR = "received_at - make_dt_interval(0, 0, minute(received_at), extract(SECOND FROM received_at))"


class HourlyPosting(StreamPosting):
    """The posting step, which also stores each micro-batch's additions per hour and status."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        added = self._read("decisions", batch_id).groupBy(F.expr(HOUR).alias("hour_start"), "status").agg(
            F.count("*").alias("requests"), F.sum("quantity").alias("units"), F.sum(line_amount("quantity", "price")).alias("amount"))
        self._write(added, "hours", batch_id)


def hourly_sales(spark: SparkSession, run: str) -> DataFrame:
    """Requests, units and amount per hour and status, as posted so far by the stream in ``run``."""
    return spark.read.parquet(f"{run}/hours").groupBy("hour_start", "status").agg(
        F.sum("requests").alias("requests"), F.sum("units").alias("units"), money(F.sum("amount")).alias("amount"))


def stream_hourly_sales(spark: SparkSession, path: str, out: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Post the request stream and return its figures per clock hour of arrival and status.

    Refused requests count at list price too: that is what was missed.
    Calling this again with the same ``out`` resumes where it stopped.
    """
    run = out or fresh_run_folder(spark, "stream_hourly_sales")
    run_posting_stream(spark, path, run, source, max_files_per_trigger, step=HourlyPosting)
    return hourly_sales(spark, run)


STREAM_HOURLY_SALES_SQL = f"""
WITH RECURSIVE {POSTING_CHECK_CTES}, {posting_walk_ctes('el')},
d AS (SELECT date_trunc('hour', rq.received_at) AS hour_start, rq.quantity,
             CAST(CAST(rq.quantity AS DECIMAL(18,0)) * p.price AS DECIMAL(18,2)) AS amt,
             CASE WHEN own.dup THEN 'duplicate_key' WHEN own.inv THEN 'invalid_reference'
                  WHEN w.acc THEN 'accepted' ELSE 'unavailable' END AS status
      FROM rq JOIN own USING (request_seq) LEFT JOIN walk w ON w.request_seq = rq.request_seq
      LEFT JOIN products p ON p.product_id = rq.product_id)
SELECT hour_start, status, count(*) AS requests, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amt) AS DECIMAL(38,2)) AS amount
FROM d GROUP BY 1, 2
"""
