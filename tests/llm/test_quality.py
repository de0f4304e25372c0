"""The quality network: held-out accuracy on made-up prose and noise, gradients of whole texts, odd rows."""

from __future__ import annotations

import random

import numpy as np
from rows import ODD, documents
from pyspark.sql import functions as F

from souk.llm import quality


def sample(good: bool, seed: int) -> str:
    rng = random.Random(seed)
    if good:
        return " ".join(rng.choice("the river moved slowly past old houses and quiet gardens".split()) for _ in range(120)) + "."
    return "".join(rng.choice("$#@!~ 0123456789xX><") for _ in range(600))


def test_held_out_accuracy(spark):
    docs = documents(spark, [sample(i % 2 == 0, i) for i in range(300)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    net = quality.fit(docs, labels)
    rows = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("out"), quality.score(F.col("text"), net).alias("score")).collect()
    out = [r for r in rows if r["out"]]
    assert len(out) > 60
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in out]) > 0.95


def test_training_reads_whole_texts(spark):
    # Made-up texts with the same kind of prose in the middle; every other one starts and ends in noise.
    texts = []
    for i in range(150):
        prose = " ".join(sample(True, 10 * i + k) for k in range(7))[:4400]
        edge = [sample(i % 2 == 0, 10 * i + k)[:600] for k in (8, 9)]
        texts.append(edge[0] + prose + edge[1])
    docs = documents(spark, texts)
    net = quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    right = [(quality.probability(net, t) >= 0.5) == (i % 2 == 0) for i, t in enumerate(texts)]
    assert np.mean(right) > 0.95


def test_every_chunk_counts():
    rng = np.random.default_rng(1)
    net = quality.Network(rng.normal(size=(4, 256, 3)).astype(np.float32), np.zeros(3, np.float32), np.ones(3, np.float32), -3.0)
    text = "a" * 5000
    plain = []
    for start in range(0, 5000, quality.CHUNK):
        chunk = (text.encode()[start : start + quality.CHUNK + 3] + bytes(quality.CHUNK + 3))[: quality.CHUNK + 3]
        sums = [[sum(net.taps[k, chunk[p + k], f] for k in range(4)) for f in range(3)] for p in range(quality.CHUNK)]
        plain.append(np.maximum(np.max(sums, axis=0), 0))
    expected = 1 / (1 + np.exp(-(np.mean(plain, axis=0).sum() - 3)))
    assert np.isclose(quality.probability(net, text), expected, atol=1e-5)
    assert quality.probability(net, text) != quality.probability(net, text[:-1] + "🙂")


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, ODD)
    net = quality.fit(docs, spark.createDataFrame([(None, 1), (1, None), (2, 0), (2, 1)], "doc_id long, quality int"))
    kept = quality.keep_good(docs, net)
    assert kept.columns == docs.columns and kept.count() == len(ODD)
    assert quality.keep_good(documents(spark, []), net).count() == 0
