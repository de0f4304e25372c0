"""Eigenvectors in extended precision, and whitened coordinates against a direct computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from souk.llm.whitening import eigen, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, id string, n string"


def symmetric(values: list[float], seed: int) -> tuple[np.ndarray, np.ndarray]:
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    made = turn @ np.diag(values) @ turn.T
    return (made + made.T) / 2, turn


@pytest.mark.parametrize("values", [
    [5.0, 3.0, 2.0, 1.0, 0.5],
    [1e6, 1.0, 1e-3, 1e-4],
    [2 + 1e-9, 2.0, 2 - 1e-9, 1.0, 1 - 1e-10, 0.1],
    [3.0, 3.0, 3.0, 1.0],
    [1.0, 0.0, 0.0],
    [0.0, 0.0],
    list(np.geomspace(1e5, 1, 40)),
])
def test_eigenvectors(values):
    matrix, _ = symmetric(values, len(values))
    found, vectors = eigen(matrix)
    exact, size = matrix.astype(np.longdouble), max(values) or 1
    assert np.allclose(found.astype(float), sorted(values, reverse=True), rtol=0, atol=1e-14 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-17
    assert np.abs(exact @ vectors - vectors * found).max() < 1e-17 * size


def embeddings(count: int, size: int, seed: int = 3) -> list[tuple]:
    rng = np.random.default_rng(seed)
    made = rng.normal(size=(count, size)) * np.geomspace(1, 0.1, size) + rng.normal(size=size)
    return [(i, v.tolist(), 0, "a", None) for i, v in enumerate(made.astype(np.float32))]


def plain(vectors: list[list[float]]) -> tuple:
    """The fit list, its covariance's eigenvalues and eigenvectors, all at once in memory."""
    fit = np.array(sorted({tuple(math.floor(256 * c) for c in v) for v in vectors}))
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    return fit, values[::-1], axes[:, ::-1]


def test_equals_direct_computation(spark):
    rows = embeddings(400, 12)
    odd = [(None, rows[0][1], 0, None, None), (5, rows[5][1], 0, None, None), (900, None, 0, None, None), (901, [1.0] * 11 + [None], 0, None, None),
           (902, [float("nan")] * 12, 0, None, None), (903, [float("inf")] * 12, 0, None, None), (904, [1.0, 2.0], 0, None, None), (905, [], 0, None, None)]
    copies = [(1000 + i, rows[7][1], 0, None, None) for i in range(200)]
    found = whiten(spark.createDataFrame(rows + odd + copies, SCHEMA).repartition(7)).collect()
    assert len(found) == 4 * (400 + 2 + 200)
    fit, values, axes = plain([r[1] for r in rows])
    sums, n = fit.sum(axis=0), len(fit)
    vectors = {r[0]: r[1] for r in rows + copies}
    signs = {}
    for r in found:
        assert r["n"] == n and r["identity_error"] < 1e-12
        x = np.floor(np.array(vectors.get(r["vec_id"], rows[0][1])) * 256).astype(int)
        assert r["deviation"] == int(((n * x - sums) ** 2).sum())
        k = r["component"] - 1
        wanted = (x - sums / n) @ axes[:, k] / math.sqrt(values[k])
        signs.setdefault(k, 1 if wanted * r["whitened"] > 0 else -1)
        assert r["whitened"] * signs[k] == pytest.approx(wanted, abs=1e-10)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-10)


def test_small_and_flat_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    one = whiten(spark.createDataFrame([(1, [0.5, 0.5], 0, None, None)] * 2, SCHEMA)).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in one] == [
        (1, 1, 0, None, None, None), (2, 1, 0, None, None, None)] * 2
    line = whiten(spark.createDataFrame([(i, [float(i), 0.0], 0, None, None) for i in range(3)], SCHEMA)).collect()
    assert sorted(round(abs(r["whitened"]), 6) for r in line if r["component"] == 1) == [0, 1.224745, 1.224745]
    assert all(r["whitened"] is None for r in line if r["component"] == 2)


def test_very_large_entries(spark):
    rows = [(i, [1e12 * i, float(i % 3)], 0, None, None) for i in range(5)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    xs = [[math.floor(256 * float(np.float32(c))) for c in r[1]] for r in rows]
    sums = [sum(c) for c in zip(*xs)]
    for r in found:
        assert r["deviation"] == sum((5 * c - s) ** 2 for c, s in zip(xs[r["vec_id"]], sums))
