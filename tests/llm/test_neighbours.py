"""Neighbours against brute force: recall, exact scores, ties and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from souk.llm import neighbours


def table(spark, vectors, ids=None):
    ids = ids or range(len(vectors))
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], "x") for i, v in zip(ids, vectors)],
                                 "vec_id long, embedding array<float>, bucket string")


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    vectors = (centres[rng.integers(0, 40, 2000)] + 0.4 * rng.normal(size=(2000, 32))).astype(np.float32)
    found = neighbours.nearest(table(spark, vectors), F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2000, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = set(np.argsort(-cosine)[:5].tolist())
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], [cosine[r["vec_id"]] for r in own], atol=1e-12)
        assert [r["score"] for r in own] == sorted((r["score"] for r in own), reverse=True)
        hits += len(best & {r["vec_id"] for r in own})
    assert hits >= 0.9 * 200


def test_split_buckets_find_the_same(spark):
    vectors = table(spark, np.random.default_rng(5).normal(size=(600, 8)))
    whole, split = (neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, crowd=crowd) for crowd in (20_000, 3))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], None, [0, 0], [nan, 1], [inf, 1], [None, 1], [1, 0], [1, 0], [1, 0.1], []]
    found = neighbours.nearest(table(spark, vectors), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 6), (2, 7), (3, 8)]
    assert neighbours.nearest(table(spark, vectors[:0]), F.col("vec_id") == 0).count() == 0


def test_many_copies_of_a_query_fill_its_answer(spark):
    vectors = [[1, 2, 3]] * 30 + [[3, 2, 1]]
    found = neighbours.nearest(table(spark, vectors), F.col("vec_id") % 10 == 0).collect()
    answer = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 10, 20, 30)}
    assert answer == {0: [1, 2, 3, 4, 5], 10: [0, 1, 2, 3, 4], 20: [0, 1, 2, 3, 4], 30: [0, 1, 2, 3, 4]}
