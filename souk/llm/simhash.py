"""Near-duplicate documents by 64-bit SimHash fingerprints and chain-filtered Hamming search.

A fingerprint is cut into one segment more than the allowed number of
differing bits, and the segments form a ring. If two fingerprints are within
the distance, some segment of the ring starts a chain whose differences, added
up segment by segment, never exceed the proportional share of the distance.
The share of the first segment is zero bits and that of the first two is one,
so the pair agrees on the first segment and on one half of the second: those
bits are the bucket key. Inside a bucket the growing chain sums discard
candidates, and the last sum, over the whole ring, is the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from souk.functions.components import connected_components
from souk.llm.common import map_texts, read, whole_groups, without
from souk.session import store

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, words_per_shingle: int) -> int:
    """SimHash of a text: ASCII lower case, shingles of words with repeats, seeded XXH64.

    A bit is set if it is set in more than half of the shingle hashes. A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words_per_shingle, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1 :]
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        block = zip(starts[i : i + SHINGLES_AT_ONCE].tolist(), ends[i : i + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in block], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, print) per row, the fingerprint as a signed 64-bit integer."""

    def make():
        def compute(texts):
            prints = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
            return [(p,) for p in prints.view(np.int64).tolist()]
        return compute

    return map_texts(documents.select(id, text), text, [StructField("print", LongType())], make)


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    edges = [BITS * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bucket_keys(print_: Column, distance: int) -> Column:
    """Per chain start two keys: the first segment with either half of the second."""
    segments = _segments(distance)

    def bits(first: int, width: int) -> Column:
        return F.shiftrightunsigned(print_, first).bitwiseAND((1 << width) - 1)

    keys = []
    for i, (first, width) in enumerate(segments):
        start, size = segments[(i + 1) % len(segments)]
        for half, (a, w) in enumerate([(start, size // 2), (start + size // 2, size - size // 2)]):
            value = F.shiftleft(bits(first, width), w).bitwiseOR(bits(a, w))
            keys.append(F.shiftleft(value, 8).bitwiseOR(2 * i + half))
    return F.array(*keys)


def _chain_masks(distance: int) -> list[list[tuple[np.uint64, int]]]:
    """Per chain start, the mask and the bit budget of each growing chain."""
    masks = [((1 << width) - 1) << first for first, width in _segments(distance)]
    n = len(masks)
    chains = []
    for i in range(n):
        chain, covered = [], 0
        for length in range(1, n + 1):
            covered |= masks[(i + length - 1) % n]
            chain.append((np.uint64(covered), length * distance // n))
        chains.append(chain)
    return chains


def _near(one: np.uint64, others: np.ndarray, chain: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Positions in ``others`` whose every chain sum from this start stays within its budget."""
    differing = others ^ one
    left = np.arange(len(others))
    for mask, budget in chain:
        left = left[np.bitwise_count(differing[left] & mask) <= budget]
    return left


def _spanning_links(prints: np.ndarray, chain: list[tuple[np.uint64, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what the chain filter connects, one per newly reached fingerprint."""
    rest, queue = prints, []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        one = queue.pop()
        found = _near(one, rest, chain)
        if len(found):
            yield np.full(len(found), one), rest[found]
            queue.extend(rest[found])
            rest = np.delete(rest, found)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """(a, b) links whose components are those of all pairs of distinct ``print`` within ``distance`` bits.

    A bucket emits at most one link per fingerprint, however dense it is.
    """
    chains = _chain_masks(distance)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            keys, values = group["key"], group["print"].view(np.uint64)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            made = [pair for i in np.flatnonzero(np.diff(edges) > 1)
                    for pair in _spanning_links(values[edges[i] : edges[i + 1]], chains[(keys[edges[i]] & 255) // 2])]
            if made:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*made))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = prints.select("print", F.explode(_bucket_keys(F.col("print"), distance)).alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 4, distance: int = 4,
                    id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns one row per input row: ``id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable. NULL and empty texts have
    fingerprint 0 and are linked like any other. Rows that repeat an id are
    grouped by their own texts; a NULL id is never a component's id unless the
    component has no other. An empty table gives no rows. Other columns are
    ignored.
    """
    prints = store(fingerprints(documents, words_per_shingle, id, text).toDF("id", "print"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("low"))
    roots = connected_components(near_links(distinct, distance))
    rooted = store(distinct.join(roots.toDF("print", "root"), "print", "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")), "rooted-fingerprints")
    # Both sides are stored, so a group that holds very many fingerprints is split over tasks.
    names = store(rooted.groupBy("root").agg(F.min("low").alias("component_id")), "component-names")
    named = store(rooted.join(names, "root").select("print", "component_id"), "components")
    return prints.join(named, "print").select(
        F.col("id").alias(id),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def without_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with only the smallest id of every near-duplicate group, all columns unchanged.

    Rows without an id always stay: nothing names them.
    """
    groups = near_duplicates(documents, id=id, text=text)
    dropped = groups.groupBy(F.col(id).alias("id")).agg(F.min(F.col("component_id") != F.col(id)).alias("always")).where("always")
    rows = documents.select(F.struct("*").alias("row"), F.col(id).alias("id"))
    return without(rows, store(dropped, "near-duplicates"), "id").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(read(spark, folder, "documents"))
