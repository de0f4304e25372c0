"""Shared steps of the text operators: reading tables, storing results, mapping whole texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The stored Parquet table ``table`` under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``dropped``.

    What is dropped grows with the corpus, so it is never broadcast: the plan is
    the same at every size.
    """
    return rows.join(dropped.hint("merge"), key, "left_anti")


def map_texts(rows: DataFrame, text: str, fields: list[StructField],
              make: Callable[[], Callable[[list[str]], list[tuple]]]) -> DataFrame:
    """Replace column ``text`` by ``fields`` computed from each whole text; other columns stay.

    ``make`` runs once per task and returns a function from a list of texts
    (NULL is empty) to one tuple of field values per text.
    """
    kept = [c for c in rows.columns if c != text]
    schema = StructType([rows.schema[c] for c in kept] + fields)
    kinds = [to_arrow_type(f.dataType) for f in fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            # A slice at a time, so that memory follows a few texts and not the Arrow batch.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column(len(kept)).to_pylist()
                made = compute([t or "" for t in texts])
                columns = [pa.array(column, kind) for column, kind in zip(zip(*made), kinds)]
                yield pa.RecordBatch.from_arrays(part.columns[: len(kept)] + columns, names)

    return rows.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`")).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Regroup batches sorted by the integer column ``key`` so that no key spans two of them."""
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        new = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        if not batch.num_rows:
            continue
        if held:
            new = {n: np.concatenate([held[n], new[n]]) for n in new}
        keys = new[key]
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield {n: v[:cut] for n, v in new.items()}
        held = {n: v[cut:] for n, v in new.items()}
    if held:
        yield held
