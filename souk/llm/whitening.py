"""Whitening of embeddings along the principal components of their covariance.

Sums and the covariance are added up where the vectors lie; only a matrix with
one row and column per dimension reaches the driver. Its eigenvectors are found
in single precision and then corrected: each round measures how far they are
from being orthogonal and from making the matrix diagonal, and removes that
error with a few matrix products in extended precision. The number of right
digits doubles per round. Eigenvalues too close for that are told apart by
solving the small problem of their own subspace.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.common import read
from souk.session import store

# Eigenvalues below this share of their sum are rounding errors of a direction without variance.
NOTHING = 1e-14


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, in extended precision."""
    size = len(matrix)
    # A power of two, so that scaling rounds nothing.
    scale = 2.0 ** int(np.frexp(np.abs(matrix).max(initial=0))[1])
    exact = (matrix / scale).astype(np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    unit, rounding = np.eye(size, dtype=np.longdouble), np.finfo(np.longdouble).eps
    for _ in range(50):
        skew = unit - vectors.T @ vectors
        mixed = vectors.T @ exact @ vectors
        off = mixed * (1 - unit)
        if max(np.abs(skew).max(initial=0), np.abs(off).max(initial=0)) <= 8 * size * rounding:
            break
        values = np.diag(mixed) / (1 - np.diag(skew))
        # Closer eigenvalues would give corrections that are too large to converge, or only rounding errors.
        close = max(16 * (_norm(off) + _norm(exact) * _norm(skew)), np.sqrt(rounding) * _norm(exact))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        turn = np.where(apart, (mixed + values[None, :] * skew) / np.where(apart, gaps, 1), 0)
        # Only the antisymmetric part turns; the rest is what orthogonality asks for, free of the gaps' rounding.
        vectors = vectors + vectors @ ((turn - turn.T + skew) / 2)
        for members in _clusters(values, close):
            vectors[:, members] = vectors[:, members] @ _turned(exact, vectors[:, members])
    values = np.diag(vectors.T @ exact @ vectors)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    # Either sign is an eigenvector; the largest entry is made positive.
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(size)]) if size else 1
    return values[order] * scale, vectors * signs


def _norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(float)))


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Places of eigenvalues that lie within ``close`` of a neighbour."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > close) + 1)
    return [g for g in groups if len(g) > 1]


def _turned(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The rotation within the span of ``vectors`` that makes the matrix diagonal there, orthogonal in extended precision."""
    inner = vectors.T @ matrix @ vectors
    # Without the common part, what tells the members apart fills the digits.
    inner = inner - np.eye(len(inner)) * np.trace(inner) / len(inner)
    largest = np.abs(inner).max() or 1
    turn = np.linalg.eigh((inner / largest).astype(float))[1].astype(np.longdouble)
    return turn @ (3 * np.eye(len(turn)) - turn.T @ turn) / 2


def _added(rows: DataFrame, shape: tuple[int, int], make) -> np.ndarray:
    """The sum over all vectors of rows (column x) of a matrix that ``make`` gives for many vectors at once."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += make(_vectors(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    found = rows.select("x").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros(shape[0] * shape[1])
    for cell, value in found:
        total[cell] = value
    return total.reshape(shape)


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def whiten(vectors: DataFrame, components: int = 4, grid: int = 256, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Coordinates of each vector on the leading principal components, each with variance one.

    Entries are first rounded down to whole multiples of 1/``grid``. Every
    distinct rounded vector counts once in means and covariance, so copies do not
    pull the components towards them.

    Returns a row per vector and component: ``id``, ``component`` from 1 by
    falling variance, ``n`` (distinct vectors), ``deviation`` (the exact sum of
    squares of n times the vector less the sum of all), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``
    (how far the covariance of the coordinates, measured over all distinct
    vectors, is from the identity). Rows keep their own id, NULL and repeated
    ones too.

    Vectors that are NULL, empty, or hold NULL or non-finite entries are left
    out, as are those of another length than most have (of two equally common
    lengths the greater counts). Where there is no variance at all, or none along
    a component, ``whitened`` is NULL; a ``deviation`` of over 38 digits is NULL.
    Fewer dimensions than ``components`` give fewer rows. An empty table gives no
    rows. Other columns are ignored.
    """
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.select(F.col(f"`{id}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v")).where(finite).select(
        "id", F.transform("v", lambda c: F.floor(c * grid)).alias("x"))
    fit = store(rows.select("x").distinct(), "distinct-vectors")

    found = fit.select(F.size("x").alias("size"), F.posexplode("x").alias("place", "c")).groupBy("size", "place").agg(
        F.count("*").alias("n"), F.sum(F.col("c").cast("decimal(38,0)")).alias("sum"), F.max(F.abs(F.col("c").cast("double"))).alias("top")).collect()
    n, size = max(((r["n"], r["size"]) for r in found), default=(0, 0))
    places = sorted((r["place"], int(r["sum"]), r["top"]) for r in found if r["size"] == size)
    sums = [total for _, total, _ in places]
    means = np.array([s / n for s in sums])
    top = max((largest for *_, largest in places), default=0)
    rows, fit = rows.where(F.size("x") == size), fit.where(F.size("x") == size)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - means if len(x) else np.zeros((0, size))
        return centred.T @ centred

    values, axes = eigen(_added(fit, (size, size), products) / max(n, 1))
    values, axes, whole = values[:components].astype(float), axes[:, :components], float(values.sum())
    varied = values > NOTHING * whole
    onto = (axes[:, varied] / np.sqrt(values[varied])).astype(float)
    count = int(varied.sum())

    def spread(x: np.ndarray) -> np.ndarray:
        placed = (x - means) @ onto if len(x) else np.zeros((0, count))
        return placed.T @ placed

    error = float(np.abs(_added(fit, (count, count), spread) / n - np.eye(count)).max()) if count else None
    explained = [float(v) / whole if whole else None for v in values]
    # Numbers of 63 bits do for any usual vectors; Python's own integers for the rest.
    kind = np.int64 if size * n * top * top < 2**62 else object
    exact_sums, square = np.array(sums, kind), sum(s * s for s in sums)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch.column(1))
            whole_numbers = x.astype(kind)
            squares, along = (whole_numbers * whole_numbers).sum(axis=1).tolist(), (whole_numbers @ exact_sums).tolist()
            deviation = [n * n * q - 2 * n * a + square for q, a in zip(squares, along)]
            placed = np.full((len(x), len(values)), np.nan)
            placed[:, varied] = (x - means) @ onto
            row = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)),
                pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)).take(pa.array(row)),
                pa.array(placed.ravel(), from_pandas=True),
                pa.array(explained * len(x), pa.float64()),
                pa.array([error] * len(row), pa.float64()),
            ], names)

    kind_of_id = rows.schema["id"].dataType.simpleString()
    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return rows.mapInArrow(coordinates, f"id {kind_of_id}, component int, n long, deviation decimal(38,0), whitened double, "
                                        "explained double, identity_error double").withColumnRenamed("id", id)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened coordinates of every stored embedding."""
    return whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
