"""Sale posting on a stream: keys and stock carried across micro-batches, restart-safe, with low-stock alerts.

The request feed is read with Structured Streaming. Which request first used an
order or line id is kept in Spark's state store by id, started with the ids of
the stored history. A micro-batch looks up the ids it holds and nothing else, so
its work follows its own size, not that of the history or of what was posted
before. The same state drops a re-delivered copy of a request.

Every micro-batch is then posted by ``foreachBatch`` with the same decision as
the batch job, against the per-product stock left by the micro-batch before, a
state table (``state/batch_id=k``) with one row per product. Outputs go into
folders named by the batch id, which a replay after a failure writes again
instead of posting twice. A restarted query resumes from Spark's checkpoint after
the last completed micro-batch. Stock never returns: nothing restocks.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from souk.operators.posting import (
    OUTCOME_COLUMNS,
    POST_SALES_SQL,
    STREAM_LOW_STOCK_ALERTS_SQL as OPERATOR_STREAM_LOW_STOCK_ALERTS_SQL,
    appended_lines,
    appended_orders,
    decide_requests,
    first_crossings,
    low_stock_rows,
    opening_stock,
    reduce_inventory,
)
from souk.schema import SCHEMAS
from souk.session import fresh_run_folder
from souk.streaming.state import run_to_end
from souk.tables import RetailTables, load

# Ids are kept in blocks of this many, spread over so many groups; a running stream must keep both.
BLOCK, ID_GROUPS = 1024, 1024
ID_BLOCK = f"(id - pmod(id, {BLOCK})) div {BLOCK}"
ID_GROUP = f"coalesce(pmod({ID_BLOCK}, {ID_GROUPS}), 0)"
# Id columns checked for reuse, with the stored table that already owns ids of that kind.
ID_KINDS = {"order_id": "market_orders", "order_item_id": "order_items"}


class Blocks:
    """A part of the state read and written in blocks of ids, each at most once per call."""

    def __init__(self, state):
        self.state, self.read, self.changed = state, {}, set()

    def find(self, id: int) -> tuple[dict[int, int], int]:
        """The block of ``id``, as place -> request_seq, and the place of ``id`` in it."""
        block, place = divmod(id, BLOCK)
        if block not in self.read:
            found = self.state.getValue((block,))
            stored = array("q", bytes(found[0]) if found else b"")
            self.read[block] = dict(zip(stored[::2], stored[1::2]))
        return self.read[block], place

    def put(self, id: int, seq: int) -> None:
        block, place = self.find(id)
        block[place] = seq
        self.changed.add(id // BLOCK)

    def save(self) -> None:
        for block in self.changed:
            pairs = array("q", [number for pair in self.read[block].items() for number in pair])
            self.state.updateValue((block,), (pairs.tobytes(),))


class IdOwners(StatefulProcessor):
    """Remembers which request first used each id, and tells later ones that it is taken."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.history = handle.getMapState("history", "block long", "used binary")
        self.owners = handle.getMapState("owners", "block long", "places_and_requests binary")
        # Requests that own no id, so that their copies are known as well.
        self.others = handle.getMapState("others", "block long", "places_and_requests binary")

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        used = bytearray(BLOCK // 8)
        for word in initialState["words"]:
            used[8 * word["word"]:8 * word["word"] + 8] = word["bits"].to_bytes(8, "little", signed=True)
        self.history.updateValue((initialState["block"],), (bytes(used),))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        kind, blocks = key[0], {}
        owners, others = Blocks(self.owners), Blocks(self.others)

        def in_history(id: int) -> bool:
            block, place = divmod(id, BLOCK)
            if block not in blocks:
                found = self.history.getValue((block,))
                blocks[block] = int.from_bytes(found[0], "little") if found else 0
            return bool(blocks[block] >> place & 1)

        for id, seq, request in sorted(((row["id"], row["request_seq"], row["request"]) for row in rows), key=lambda r: r[1]):
            owner = None
            if id is not None and not in_history(id):
                block, place = owners.find(id)
                owner = block.get(place)
                if owner is None:
                    owners.put(id, seq)
                    yield Row(kind=kind, taken=False, request=request)
                    continue
            if owner is None or owner != seq:
                block, place = others.find(seq)
                if place not in block:
                    others.put(seq, seq)
                    yield Row(kind=kind, taken=id is not None, request=request)
        owners.save()
        others.save()

    def close(self) -> None:
        pass


def used_ids(t: RetailTables) -> DataFrame:
    """The ids of the stored history: ``words`` of 64 bits for each ``kind``, ``part`` and ``block``, one bit per id."""
    ids = [t.raw(table).select(F.lit(column).alias("kind"), F.col(column).alias("id")) for column, table in ID_KINDS.items()]
    word = F.expr(f"cast(pmod(id, {BLOCK}) div 64 as int)").alias("word")
    bits = F.expr("bit_or(shiftleft(1L, cast(pmod(id, 64) as int)))").alias("bits")
    words = ids[0].union(ids[1]).where(F.col("id").isNotNull()).groupBy(
        "kind", F.expr(ID_GROUP).alias("part"), F.expr(ID_BLOCK).alias("block"), word).agg(bits)
    return words.groupBy("kind", "part", "block").agg(F.collect_list(F.struct("word", "bits")).alias("words"))


def first_deliveries(requests: DataFrame, t: RetailTables) -> DataFrame:
    """Each request of the stream once per kind of id, with whether that id was ``taken`` before it.

    Returns ``kind``, ``taken`` and ``request``, a struct of the request's columns. On the way through the state
    a request is one text, which costs Python a fraction of the time that its single columns take.
    """
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ID_KINDS])).alias("key")
    rows = requests.select(keys, "request_seq", F.to_json(F.struct(*requests.columns), exact).alias("request")).select(
        "key.*", "request_seq", "request").withColumn("part", F.expr(ID_GROUP))
    first = rows.groupBy("kind", "part").transformWithState(
        IdOwners(), "kind string, taken boolean, request string", "append", "none",
        initialState=used_ids(t).groupBy("kind", "part"))
    return first.select("kind", "taken", F.from_json("request", requests.schema, exact).alias("request"))


class StreamPosting:
    """The per-micro-batch posting step, bound to the static tables and a run folder."""

    def __init__(self, spark: SparkSession, path: str, run: str, below: int = 10):
        self.spark, self.path, self.run, self.below = spark, path, run, below
        t = load(spark, path)
        self.t = t
        self.products = t.products
        self.opening = opening_stock(t.inventory, t.products)

    def folder(self, name: str) -> str:
        return os.path.join(self.run, name)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.folder(name), f"batch_id={batch_id}"))

    def _read(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder(name), f"batch_id={batch_id}"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        t = self.t
        # Read once: a second pass would look everything up in the state again.
        delivered = batch.checkpoint(eager=True)
        taken = delivered.where("taken").select(F.col("request.request_seq")).distinct().withColumn("taken", F.lit(True))
        requests = delivered.where(F.col("kind") == "order_id").select("request.*").join(taken, "request_seq", "left")
        stock = self._read("state", batch_id - 1) if batch_id else self.opening
        decisions = decide_requests(
            requests, t.customers.select("customer_id"), t.sellers.select("seller_id"), self.products, stock)
        self._write(decisions, "decisions", batch_id)
        decided = self._read("decisions", batch_id)
        self._write(appended_orders(decided), "new_market_orders", batch_id)
        self._write(appended_lines(decided), "new_order_items", batch_id)
        sold = decided.where(F.col("status") == "accepted").groupBy("product_id").agg(F.sum("quantity").alias("sold"))
        state = stock.join(sold, "product_id", "left").select(
            "product_id", (F.col("opening") - F.coalesce(F.col("sold"), F.lit(0))).cast("int").alias("opening")
        )
        self._write(state, "state", batch_id)
        # At most one row per inventory row: the first request that took it below the threshold.
        alerts = first_crossings(decided, t.inventory, self.opening, self.below)
        if batch_id:
            alerts = self._read("alerts", batch_id - 1).union(alerts).groupBy("inventory_id").agg(F.min("alert_seq").alias("alert_seq"))
        self._write(alerts, "alerts", batch_id)


def run_posting_stream(spark: SparkSession, path: str, run: str, source: str | None = None,
                       max_files_per_trigger: int | None = None, below: int = 10,
                       step: type[StreamPosting] = StreamPosting) -> StreamPosting:
    """Stream the request feed through the posting ``step`` until all available input is posted.

    ``source`` is the feed location (a folder or a glob of files); by default
    the landed ``sale_requests`` table. Calling this again with the same ``run``
    resumes from its checkpoint.
    """
    post = step(spark, path, run, below)
    reader = spark.readStream.schema(SCHEMAS["sale_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source or os.path.join(post.t.root, "sale_requests*.parquet"))
    run_to_end(first_deliveries(stream, post.t), post, run)
    return post


def stream_outcomes(spark: SparkSession, run: str) -> DataFrame:
    """All outcome rows posted so far by the stream in ``run``."""
    return spark.read.parquet(os.path.join(run, "decisions")).select(*OUTCOME_COLUMNS)


def post_sales_stream(spark: SparkSession, path: str, out: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Post the request stream and return one outcome row per distinct request."""
    run = out or fresh_run_folder(spark, "post_sales_stream")
    run_posting_stream(spark, path, run, source, max_files_per_trigger)
    return stream_outcomes(spark, run)


def stream_alert_rows(spark: SparkSession, path: str, run: str, below: int = 10) -> DataFrame:
    """Inventory rows under ``below`` after everything the stream in ``run`` has posted."""
    t = load(spark, path)
    decided = spark.read.parquet(os.path.join(run, "decisions"))
    accepted = decided.where(F.col("status") == "accepted").select(
        "product_id", "quantity", F.lit(True).alias("accepted")
    )
    closing = reduce_inventory(t.inventory, accepted).select("inventory_id", F.col("stock").alias("closing_stock"))
    alerts = spark.read.parquet(os.path.join(run, "alerts"))
    # Every micro-batch stores the alerts so far; the last one has them all.
    crossings = alerts.groupBy("inventory_id").agg(F.min("alert_seq").alias("alert_seq"))
    return low_stock_rows(t.inventory, closing, crossings, below)


def stream_low_stock_alerts(spark: SparkSession, path: str, out: str | None = None, below: int = 10,
                            source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Post the request stream, alerting as rows cross ``below``; return the rows left under it."""
    run = out or fresh_run_folder(spark, "stream_low_stock_alerts")
    run_posting_stream(spark, path, run, source, max_files_per_trigger, below)
    return stream_alert_rows(spark, path, run, below)


# The stream's final outcome equals the batch posting of the whole feed.
POST_SALES_STREAM_SQL = POST_SALES_SQL
STREAM_LOW_STOCK_ALERTS_SQL = OPERATOR_STREAM_LOW_STOCK_ALERTS_SQL
