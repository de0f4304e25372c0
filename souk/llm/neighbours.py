"""Approximate nearest neighbours by multiprobe p-stable hashing with exact reranking.

Unit vectors are projected on random Gaussian directions, and each projection
is cut into slots of equal width; the slots of one table's projections name a
bucket. A query looks into the bucket it falls in and into those around it, in
the order of how little it would have to move to get there, which is the order
of their estimated success. What the tables offer is merged and ranked by exact
cosine.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.common import read
from souk.session import store

QUERIES_AT_ONCE = 256


def _directions(size: int, tables: int, projections: int, width: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(tables, size, projections)) / width, rng.uniform(0, 1, (tables, projections))


def _places(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """(tables, vectors, projections): where each unit vector lies, in slots."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    directions, shifts = _directions(vectors.shape[1], tables, projections, width, seed)
    return unit @ directions + shifts[:, None, :]


def _bucket(table: int, slots: np.ndarray) -> np.ndarray:
    """One integer per row of slot numbers."""
    key = np.full(slots.shape[:-1], table, np.int64)
    for k in range(slots.shape[-1]):
        key = key * 64 + (slots[..., k].astype(np.int64) + 32)
    return key


def _probes(places: np.ndarray, probes: int) -> np.ndarray:
    """(vectors, probes, projections): slots of the buckets to visit, nearest first."""
    moves = np.array(list(itertools.product((-2, -1, 0, 1, 2), repeat=places.shape[1])))
    own = np.floor(places)
    inside = places - own
    steps = np.arange(-2, 3)
    # Distance from the vector to the near edge of the slot that lies ``steps`` away.
    gaps = np.maximum(0, np.maximum(steps - inside[..., None], inside[..., None] - steps - 1)) ** 2
    cost = sum(gaps[:, k, moves[:, k] + 2] for k in range(places.shape[1]))
    order = np.argsort(cost, axis=1, kind="stable")[:, :probes]
    return own[:, None, :] + moves[order]


def _matrix(column: pa.Array) -> np.ndarray:
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, "<f8").reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 2, projections: int = 5, width: float = 2.0,
            probes: int = 96, seed: int = 11, crowd: int = 20_000, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each query row, by cosine.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties to the
    smaller id, fewer rows where there are fewer candidates. Every vector is
    indexed in every table; ``probes`` buckets are visited per query and table.
    A bucket of more than ``crowd`` vectors is split into parts of about that
    size, and its queries visit every part, so no task holds a whole hot bucket.
    Vectors that are NULL, zero, or hold NULL or non-finite components take no
    part, nor do rows without an id; vectors of another length than the first
    one found raise an error. Rows that repeat id and vector count once. An
    empty table gives no rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asked"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & usable)
    # Equal vectors are searched and found as one, named by their smallest id.
    groups = store(rows.groupBy("vector").agg(F.min("id").alias("group"), F.max("asked").alias("asked")), "vectors")
    members = store(rows.join(groups.select("vector", "group"), "vector").select("group", "id", "asked").distinct(), "vector-ids")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy()
            if not batch.num_rows:
                continue
            matrix = flat.reshape(batch.num_rows, -1)
            names, asked = batch.column(0).to_numpy(), np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
            raw = pa.array([v.tobytes() for v in matrix], pa.binary())
            for table, places in enumerate(_places(matrix, tables, projections, width, seed)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_bucket(table, np.floor(places))), pa.array(np.zeros(len(matrix), bool)), pa.array(names), raw], columns)
                for start in range(0, len(asked), QUERIES_AT_ONCE):
                    some = asked[start : start + QUERIES_AT_ONCE]
                    keys = _bucket(table, _probes(places[some], probes))
                    owner = np.repeat(some, keys.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel()), pa.array(np.ones(len(owner), bool)), pa.array(names[owner]), raw.take(pa.array(owner))], columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, names, held = None, [], []
        for batch in batches:
            keys, probing = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(keys) | np.diff(probing.astype(np.int8))) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                ids, matrix = part.column(2).to_numpy(), _matrix(part.column(3))
                if not probing[start]:
                    if keys[start] != bucket:
                        bucket, names, held = keys[start], [], []
                    names.append(ids)
                    held.append(matrix)
                elif keys[start] == bucket:
                    names, held = [np.concatenate(names)], [np.concatenate(held)]
                    yield _ranked(ids, matrix, names[0], held[0], k + 1)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                for table, places in enumerate(_places(matrix, tables, projections, width, seed)):
                    yield pa.RecordBatch.from_arrays([pa.array(_bucket(table, np.floor(places)))], ["bucket"])

    columns = ["bucket", "probe", "id", "vector"]
    sizes = groups.select("vector").mapInArrow(buckets, "bucket long").groupBy("bucket").count()
    crowded = store(sizes.where(F.col("count") > crowd).select("bucket", F.ceil(F.col("count") / crowd).alias("parts")), "crowded-buckets")
    visited = F.when(F.col("probe"), F.sequence(F.lit(1), "parts")).otherwise(F.array(F.pmod(F.xxhash64("id"), "parts") + 1))
    part = F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(
        F.transform(visited, lambda n: F.xxhash64("bucket", n)))).alias("bucket")
    offered = (
        groups.select("group", "vector", "asked").mapInArrow(hashed, "bucket long, probe boolean, id long, vector binary")
        .join(crowded, "bucket", "left").select(part, "probe", "id", "vector")
        .repartition("bucket").sortWithinPartitions("bucket", "probe")
        .mapInArrow(search, "query long, group long, score double")
        .distinct()
    )
    # A group offers at least one id, so k + 1 groups leave k rows besides the query's own.
    hits = _best(offered, "query", "group", k + 1)
    ids = members.withColumn("n", F.row_number().over(Window.partitionBy("group").orderBy("id"))).where(F.col("n") <= k + 1)
    hits = _best(hits.join(ids.select("group", "id"), "group"), "query", "id", k + 1)
    asked = members.where("asked").select(F.col("group").alias("query"), F.col("id").alias("query_id"))
    answers = asked.join(hits.select("query", "id", "score"), "query").where("id <> query_id")
    return _best(answers, "query_id", "id", k).select("query_id", "rank", F.col("id").alias(id), "score")


def _best(rows: DataFrame, query: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(query).orderBy(F.desc("score"), tie)
    return rows.drop("rank").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(queries: np.ndarray, wanted: np.ndarray, names: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The best ``k`` of a bucket for each query, with exact cosines in double precision."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    k, made = min(k, len(names)), []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = wanted[start : start + QUERIES_AT_ONCE]
        near = part @ vectors.T / lengths
        # A little more than k, so that ties at the edge are settled by the exact score and the id.
        limit = -np.partition(-near, k - 1, axis=1)[:, k - 1]
        row, column = np.nonzero(near >= (limit - 1e-9 * np.abs(limit))[:, None])
        exact = np.einsum("ij,ij->i", part[row], vectors[column]) / (
            np.sqrt(np.einsum("ij,ij->i", part[row], part[row])) * lengths[column])
        made.append((queries[start + row], names[column], exact))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made)], ["query", "group", "score"])


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest rows for every stored embedding whose id is divisible by ``every``."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % every == 0)
