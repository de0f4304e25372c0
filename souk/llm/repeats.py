"""Removal of long byte strings that occur more than once in a corpus.

Every string of the given length is named by its anchor, the smallest hash
among the short strings in it. Neighbouring strings with one anchor form a run,
so equal strings always lie in runs of one anchor. Runs that are equal as a
whole are repeated as a whole. Only runs that share an anchor but differ are
open: they lie where a repeated passage begins or ends. Their bytes are gathered
by anchor and their suffixes sorted; strings with a common prefix of the full
length stand side by side there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.common import read
from souk.llm.suffixes import repeated_windows
from souk.session import store

GRAM = 32
# Contexts are sorted together up to about this many bytes.
SORTED_AT_ONCE = 1 << 20
KEY = ["text_key", "text_check"]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position, doubled up from single bytes."""
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    hashes, size, factor = values[data], 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(hashes) - width + 1
    blocks = np.concatenate([hashes, np.full(-len(hashes) % width, (1 << 64) - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def runs_of(data: bytes, length: int) -> list[tuple[int, int, int, int, bool]]:
    """(anchor, digest, start, strings, folded) of each run of a text.

    A folded run holds its anchor twice, so it may repeat a string in itself.
    """
    if len(data) < length:
        return []
    width = length - GRAM + 1
    hashes = _gram_hashes(np.frombuffer(data, np.uint8))
    anchors = _smallest(hashes, width)
    edges = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]])
    digest = xxhash.xxh64_intdigest
    return [
        (a, digest(data[s : e - 1 + length]), s, e - s, np.count_nonzero(hashes[s : e - 1 + width] == a) > 1)
        for a, s, e in zip(anchors[edges[:-1]], edges[:-1].tolist(), edges[1:].tolist())
    ]


def _keyed(documents: DataFrame, text: str) -> DataFrame:
    """The texts with 96 bits that name each of them."""
    content = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.xxhash64(content).alias("text_key"), F.hash(content).alias("text_check"), content.alias("text"))


def _classified(texts: DataFrame, length: int) -> DataFrame:
    """Runs that are repeated as a whole, and one of each kind of run that shares an anchor with others.

    Columns: ``text_key``, ``text_check``, ``start``, ``strings``, ``anchor``
    (NULL for the first sort) and ``whole``, whether the run is known to repeat.
    """
    columns = ["spread", "anchor", "digest", *KEY, "start", "strings", "state"]
    SETTLED, COPIED, FOLDED = 4, 2, 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row, text in enumerate(batch.column(2).to_pylist()):
                made += [(a, d, row, s, n, FOLDED * f) for a, d, s, n, f in runs_of(text.encode(), length)]
            if not made:
                continue
            anchor, digest, row, start, strings, state = (np.array(c, k) for c, k in zip(
                zip(*made), (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int8)))
            anchor, digest = anchor.view(np.int64), digest.view(np.int64)
            # Combine here: equal runs are settled, and one of them speaks for all. A very common run stays a few rows.
            order = np.lexsort((digest, anchor))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(digest[order]) != 0)
            copied = np.repeat(np.diff([*np.flatnonzero(new), len(order)]) > 1, np.diff([*np.flatnonzero(new), len(order)]))
            state[order] |= (COPIED * copied).astype(np.int8)
            state[order[~new]] = SETTLED
            spread = np.where(state == SETTLED, digest ^ np.arange(len(digest)) * 0x9E3779B97F4A7, anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread), pa.array(anchor), pa.array(digest), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32)), pa.array(state)], columns)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole(batches, "anchor"):
            anchor, digest, state = (batch.column(c).to_numpy() for c in ("anchor", "digest", "state"))
            settled = state == SETTLED
            open_ = np.flatnonzero(~settled)
            a, d = anchor[open_], digest[open_]
            new_anchor = np.ones(len(a), bool)
            new_anchor[1:] = a[1:] != a[:-1]
            new_kind = new_anchor.copy()
            new_kind[1:] |= d[1:] != d[:-1]
            kind, group = np.cumsum(new_kind) - 1, np.cumsum(new_anchor) - 1
            whole = (np.bincount(kind)[kind] > 1) | (state[open_] & COPIED > 0) if len(a) else np.zeros(0, bool)
            kinds = np.bincount(group[new_kind])[group] if len(a) else np.zeros(0, int)
            compare = new_kind & ((kinds > 1) | (~whole & (state[open_] & FOLDED > 0)))
            is_whole = settled.copy()
            is_whole[open_] = whole
            compared = np.zeros(len(state), bool)
            compared[open_] = compare
            keep = pa.array(np.flatnonzero(is_whole | compared))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(keep) for c in (*KEY, "start", "strings")]
                + [pa.array(anchor, mask=~compared).take(keep), pa.array(is_whole).take(keep)], [*KEY, "start", "strings", "anchor", "whole"])

    runs = texts.select(*KEY, "text").mapInArrow(
        find, "spread long, anchor long, digest long, text_key long, text_check int, start int, strings int, state byte")
    return runs.repartition("spread").sortWithinPartitions("anchor", "digest").mapInArrow(
        classify, "text_key long, text_check int, start int, strings int, anchor long, whole boolean")


def _whole(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``key``, cut so that no key spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[0].column(key)[0].as_py() != keys[0]):
            done = pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
            yield done
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def repeated_spans(documents: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """Spans of bytes covered by strings of ``length`` bytes that start more than once in the corpus.

    Returns one row per different text that has any: ``text_key``,
    ``text_check`` and ``spans``, an array of (start, end).
    """
    texts = _keyed(documents, text)
    runs = store(_classified(texts, length), "text-runs")
    asked = runs.where("anchor is not null").groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("runs"))
    contexts = (
        texts.groupBy(*KEY).agg(F.any_value("text").alias("text")).join(asked, KEY)
        .select(*KEY, F.encode("text", "UTF-8").alias("bytes"), F.explode("runs").alias("run"))
        .select(*KEY, "run.anchor", "run.start", F.substring("bytes", F.col("run.start") + 1, F.col("run.strings") + length - 1).alias("bytes"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _whole(batches, "anchor"):
            held.append(batch)
            size += batch.column("bytes").nbytes
            if size >= SORTED_AT_ONCE:
                yield spans(pa.concat_batches(held))
                held, size = [], 0
        if held:
            yield spans(pa.concat_batches(held))

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, starts, ends = [], [], []
        first = batch.column("start").to_pylist()
        for row, repeated in enumerate(repeated_windows(batch.column("bytes").to_pylist(), length)):
            edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
            for s, e in edges.reshape(-1, 2).tolist():
                rows.append(row)
                starts.append(first[row] + s)
                ends.append(first[row] + e - 1 + length)
        taken = pa.array(rows, pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch.column(c).take(taken) for c in KEY] + [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], [*KEY, "start", "end"])

    compared = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "text_key long, text_check int, start int, end int")
    whole = runs.where("whole").select(*KEY, "start", (F.col("start") + F.col("strings") - 1 + length).alias("end"))
    return whole.union(compared).distinct().groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(documents: DataFrame, length: int = 200, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Other places in the same document count, and so do overlapping ones; all
    strings are judged on the input. Returns one row per input row: ``id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``,
    the remaining bytes. NULL texts are empty; texts shorter than ``length``
    stay whole; repeated rows lose everything from ``length`` bytes on. An empty
    table gives no rows. Other columns are ignored.
    """
    spans = store(repeated_spans(documents, length, text), "repeated-spans")

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t.encode(), s, e) for t, s, e in zip(texts, starts, ends)], columns=["n_removed", "n_spans", "kept"])

    rows = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumns({"text_key": F.xxhash64("text"), "text_check": F.hash("text")}).join(spans, KEY, "left")
    return rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans.start", "spans.end").alias("cut")).select(
        F.col("id").alias(id), "n_bytes", "cut.*")


def _cut(data: bytes, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[int, int, bytes]:
    if starts is None:
        return 0, 0, data
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    starts, ends = starts[first].tolist(), ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
    return len(data) - len(kept), len(starts), kept


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What all stored documents lose and keep when repeated strings of 200 bytes go."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
