"""Document quality by a small convolutional network over bytes, written in numpy.

A text is cut into chunks that overlap by the filter width, so every window of
bytes is seen once. Each learned filter slides over a chunk and only its
strongest response counts; the responses, averaged over all chunks of the
document, are combined into one probability. Because a filter reads single
bytes, its response is a sum of table entries, one per byte of the window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.common import read

CHUNK = 256
CHUNKS_AT_ONCE = 64


@dataclass
class Network:
    """``taps[k]`` holds what each byte adds to each filter at offset k of the window."""

    taps: np.ndarray      # (width, 256, filters)
    bias: np.ndarray      # (filters,)
    weights: np.ndarray   # (filters,)
    offset: float


def chunks_of(data: bytes, width: int) -> np.ndarray:
    """All chunks of a text as rows of ``CHUNK`` windows, the last one filled with zero bytes."""
    count = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(count * CHUNK + width - 1, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + width - 1)[::CHUNK]


def _responses(net: Network, chunks: np.ndarray) -> np.ndarray:
    """(chunks, positions, filters) responses of every filter at every window."""
    total = net.taps[0].take(chunks[:, :CHUNK], axis=0)
    for k in range(1, len(net.taps)):
        total += net.taps[k].take(chunks[:, k : k + CHUNK], axis=0)
    return total


def features(net: Network, chunks: np.ndarray) -> np.ndarray:
    """Strongest response per chunk and filter, cut off at zero."""
    parts = [_responses(net, chunks[i : i + CHUNKS_AT_ONCE]).max(1) for i in range(0, len(chunks), CHUNKS_AT_ONCE)]
    return np.maximum(np.concatenate(parts) + net.bias, 0)


def probability(net: Network, text: str) -> float:
    """Probability that a text, read as a whole, is of good quality."""
    pooled = features(net, chunks_of(text.encode(), len(net.taps))).mean(0, dtype=np.float64)
    return float(1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset, -60, 60))))


def train(texts: list[bytes], labels: list[int], filters: int = 16, width: int = 4, epochs: int = 12,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network by Adam on the log loss, in batches of documents.

    With no text or one label only there is nothing to tell apart: the result
    gives every text the share of good labels, or 1 without any.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
                  rng.normal(0, 0.3, filters).astype(np.float32), 0.0)
    if len(set(labels)) < 2:
        return Network(net.taps, net.bias, np.zeros(filters, np.float32), 60.0 if not labels or labels[0] else -60.0)
    pieces = [chunks_of(t, width) for t in texts]
    truth = np.array(labels, np.float32)
    values = [net.taps, net.bias, net.weights, np.zeros(1, np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(pieces)), max(1, len(pieces) // 32)):
            chunks = np.concatenate([pieces[i] for i in batch])
            sizes = np.array([len(pieces[i]) for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes)
            best, peak = _strongest(net, chunks)
            active = np.maximum(peak + net.bias, 0)
            pooled = np.zeros((len(batch), filters), np.float32)
            np.add.at(pooled, owner, active)
            pooled /= sizes[:, None]
            score = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + values[3][0], -60, 60)))
            error = (score - truth[batch]) / len(batch)
            back = (error / sizes)[owner][:, None] * net.weights * (active > 0)
            taps = np.zeros_like(net.taps)
            rows, columns = np.arange(len(chunks))[:, None], np.arange(filters)[None, :]
            for k in range(width):
                np.add.at(taps[k], (chunks[rows, best + k], np.broadcast_to(columns, best.shape)), back)
            step += 1
            for value, slope, m, v in zip(values, [taps, back.sum(0), pooled.T @ error, error.sum(keepdims=True)], first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.offset = float(values[3][0])
    return net


def _strongest(net: Network, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and value of the strongest response per chunk and filter."""
    best, peak = [], []
    for i in range(0, len(chunks), CHUNKS_AT_ONCE):
        all_responses = _responses(net, chunks[i : i + CHUNKS_AT_ONCE])
        best.append(all_responses.argmax(1))
        peak.append(np.take_along_axis(all_responses, best[-1][:, None], 1)[:, 0])
    return np.concatenate(best), np.concatenate(peak)


def held_out(id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all ids, chosen by checksum."""
    return F.coalesce(F.crc32(id.cast("string")) % 3 == 1, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 2000) -> Network:
    """Train on a bounded sample of labelled documents that are not held out.

    At most ``max_documents`` are drawn by a hash of their id, and each is
    read as a whole. Ids whose labels disagree or are NULL are left out; of rows
    that share an id one text is used.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = (
        documents.select("doc_id", data.alias("data"))
        .join(F.broadcast(known.select("doc_id", "quality")), "doc_id")  # at most max_documents rows
        .groupBy("doc_id", "quality").agg(F.min("data").alias("data"))
        .collect()
    )
    rows.sort(key=lambda r: r["doc_id"])
    return train([bytes(r["data"]) for r in rows], [int(r["quality"]) for r in rows])


def score(text: Column, net: Network) -> Column:
    """Probability that a whole text is of good quality; NULL and empty texts score as an empty chunk."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(net, t or "") for t in texts], dtype="float64")

    return scored(text)


def keep_good(documents: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """The documents with a score of 0.5 or more, all their columns unchanged."""
    return documents.where(score(F.col(text), net) >= 0.5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document with a network trained on the stored labels.

    Returns one row per document: ``doc_id``, ``held_out`` (its label was not
    used), ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    net = fit(documents, read(spark, folder, "labels"))
    return documents.select("doc_id", score(F.col("text"), net).alias("score")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
