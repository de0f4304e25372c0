"""Buying spells per customer, kept while sale requests stream in.

A spell is a row of requests that each come soon after the one before. Requests may
arrive in any order and at any delay, so a late one can extend a spell or join two.
The spells of each customer are kept in Spark's state store. A micro-batch changes
those of the customers it holds and stores what changed, under its own number: a
replay writes the same again, and the latest row of a spell is what counts.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from souk.schema import SCHEMAS
from souk.session import fresh_run_folder
from souk.streaming.state import run_to_end
from souk.tables import load

EPOCH, MICROSECOND = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)
CHANGE = "customer_id long, spell_start timestamp_ntz, spell_end timestamp_ntz, requests long, products long, units long, exists boolean"


class Spells(StatefulProcessor):
    """One customer's spells: from the start to the end, requests, sum of known quantities, and products."""

    def __init__(self, gap: dt.timedelta):
        self.gap = gap // MICROSECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spells = handle.getMapState("spells", "start long", "end long, requests long, units long, products array<long>")
        self.seen = handle.getMapState("seen", "request_seq long", "known boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        fresh = []
        for row in rows:
            if not self.seen.containsKey((row["request_seq"],)):
                self.seen.updateValue((row["request_seq"],), (True,))
                at = (row["received_at"] - EPOCH) // MICROSECOND
                fresh.append((at, at, 1, row["quantity"], {row["product_id"]} - {None}))
        if not fresh:
            return
        old = {start: (end, requests, units, set(products)) for (start,), (end, requests, units, products) in self.spells.iterator()}
        made: list[tuple] = []
        for spell in sorted([*fresh, *((start, *rest) for start, rest in old.items())], key=lambda s: s[:2]):
            if made and spell[0] - made[-1][1] <= self.gap:
                made[-1] = self._joined(made[-1], spell)
            else:
                made.append(spell)
        new = {start: tuple(rest) for start, *rest in made}
        for start in old.keys() - new.keys():
            self.spells.removeKey((start,))
            yield self._change(key[0], start, *old[start], exists=False)
        for start, spell in new.items():
            if old.get(start) != spell:
                end, requests, units, products = spell
                self.spells.updateValue((start,), (end, requests, units, sorted(products)))
                yield self._change(key[0], start, *spell, exists=True)

    @staticmethod
    def _joined(a: tuple, b: tuple) -> tuple:
        units = [u for u in (a[3], b[3]) if u is not None]
        return a[0], max(a[1], b[1]), a[2] + b[2], sum(units) if units else None, a[4] | b[4]

    @staticmethod
    def _change(customer: int, start: int, end: int, requests: int, units: int | None, products: set[int], exists: bool) -> Row:
        return Row(customer_id=customer, spell_start=EPOCH + start * MICROSECOND, spell_end=EPOCH + end * MICROSECOND,
                   requests=requests, products=len(products), units=units, exists=exists)

    def close(self) -> None:
        pass


def spells(spark: SparkSession, run: str) -> DataFrame:
    """All spells as known by the stream in ``run``: the latest row of each."""
    changes = spark.read.parquet(os.path.join(run, "changes"))
    columns = ["spell_end", "requests", "products", "units", "exists"]
    last = changes.groupBy("customer_id", "spell_start").agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
    return last.where("last.exists").select("customer_id", "spell_start", *[f"last.{c}" for c in columns[:-1]])


def stream_buying_spells(spark: SparkSession, path: str, out: str | None = None, gap: dt.timedelta = dt.timedelta(hours=24),
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the request feed and return each customer's spells of requests at most ``gap`` apart.

    Every request counts once, whatever becomes of it; those without a customer or a
    time of arrival are left out. ``source`` is the feed's location, by default the
    landed table. Calling this again with the same ``out`` resumes where it stopped.
    """
    run = out or fresh_run_folder(spark, "stream_buying_spells")
    reader = spark.readStream.schema(SCHEMAS["sale_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(source or os.path.join(load(spark, path).root, "sale_requests*.parquet")).select(
        "request_seq", "customer_id", "received_at", "product_id", "quantity").where("customer_id is not null and received_at is not null")

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(os.path.join(run, "changes", f"batch_id={batch_id}"))

    run_to_end(requests.groupBy("customer_id").transformWithState(Spells(gap), CHANGE, "append", "none"), write, run)
    return spells(spark, run)


STREAM_BUYING_SPELLS_SQL = """
WITH r AS (SELECT DISTINCT request_seq, customer_id, received_at, product_id, quantity FROM sale_requests WHERE customer_id IS NOT NULL),
g AS (SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL 24 HOUR, true) AS starts FROM r
      WINDOW w AS (PARTITION BY customer_id ORDER BY received_at)),
n AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY received_at, request_seq ROWS UNBOUNDED PRECEDING) AS spell FROM g)
SELECT customer_id, min(received_at) AS spell_start, max(received_at) AS spell_end, count(*) AS requests,
       count(DISTINCT product_id) AS products, CAST(sum(quantity) AS BIGINT) AS units
FROM n GROUP BY customer_id, spell
"""
