"""Packing tokenised documents into training sequences by harmonic classes.

A document may be cut. Full sequences come off first. What is left is cut into
pieces of exactly capacity/2, /4, ... down to a shortest size, and one tail
below that. All pieces of a class are equally long, and a sequence of the class
takes a fixed number of them: capacity divided by the length, rounded down.
Every worker numbers its own pieces; the counts of the workers turn these
numbers into places, so no step looks at all pieces at once.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.bpe import vocabulary
from souk.llm.common import read
from souk.session import store


# The vocabulary's special tokens. Their names in a text are those tokens.
SPECIAL = {"<|endoftext|>": 50256}


def encoder(path: str, special: dict[str, int]) -> Callable[[str], list[int]]:
    """Token ids of a text, with the names of ``special`` tokens read as such."""
    plain, names = vocabulary(path).part, re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def encode(text: str) -> list[int]:
        if not any(name in text for name in special):
            return plain(text)
        pieces = names.split(text)
        return [i for odd, piece in enumerate(pieces) for i in ([special[piece]] if odd % 2 else plain(piece))]

    return encode


def cuts(tokens: int, capacity: int, shortest: int) -> list[int]:
    """Piece lengths of a document: full sequences, then halvings of the capacity, then a tail."""
    full, rest = divmod(tokens, capacity)
    lengths, size = [capacity] * full, capacity // 2
    while size >= shortest:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, shortest: int = 64, end: int = 1,
         id: str = "doc_id", text: str = "text", special: dict[str, int] = SPECIAL) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is a file of byte-level BPE ranks; ``end`` closes each
    document; names of ``special`` tokens in a text are those tokens. Returns one
    row per piece: ``id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. Pieces fill a sequence from 0 without gaps.
    At most one sequence per class is short of pieces; those last pieces are
    shared out among sequences of their own. NULL and empty texts are one
    closing token; repeated rows are packed each. An empty table gives no rows.
    Other columns are ignored.
    """
    ids = documents.schema[id].dataType.simpleString()
    schema = f"id {ids}, start long, length long, ids_crc32 long, doc_tokens long, worker int, nth long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, worker, seen = encoder(tokenizer, special), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, rows, owners = batch.slice(first, 256), [], []
                for i, t in enumerate(part.column(1).to_pylist()):
                    tokens, start = np.array([*encode(t or ""), end], "<u4"), 0
                    for length in cuts(len(tokens), capacity, shortest):
                        rows.append((start, length, zlib.crc32(tokens[start : start + length]), len(tokens), worker, seen[length]))
                        owners.append(i)
                        seen[length] += 1
                        start += length
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 4 + [pa.int32(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owners)), *columns], schema_names)

    schema_names = [c.split()[0] for c in schema.split(", ")]
    pieces = store(documents.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(cut, schema), "pieces")

    # One row per worker and class: where the worker's pieces start among all of the class.
    counts = pieces.groupBy("length", "worker").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "worker", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("length")).alias("total"))
    # One row per class: its sequences are numbered after those of the longer classes.
    per_sequence = F.floor(F.lit(capacity) / F.col("length"))
    classes = counts.groupBy("length").agg(F.sum("n").alias("total")).withColumn("filled", F.floor(F.col("total") / per_sequence))
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    bases = classes.select("length", F.coalesce(F.sum("filled").over(longer), F.lit(0)).alias("base"),
                           F.sum("filled").over(Window.partitionBy()).alias("sequences"))
    place = F.col("before") + F.col("nth")
    placed = (
        pieces.join(starts.join(bases, "length"), ["length", "worker"])
        .withColumn("sequence_id", F.col("base") + F.floor(place / per_sequence))
        .withColumn("offset", place % per_sequence * F.col("length"))
        .withColumn("last", place >= F.floor(F.col("total") / per_sequence) * per_sequence)
    )
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    whole = placed.where("not last").select(*columns)
    return whole.union(_last_sequences(placed.where("last"), capacity).select(*columns)).withColumnRenamed("id", id)


def _last_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Share the pieces left over by the classes out among further sequences, largest first.

    They are fewer than one sequence per class, whatever the size of the input,
    so one task places them.
    """

    def fill(groups: Iterator) -> Iterator:
        import pandas as pd

        frames = list(groups)
        rows = pd.concat(frames).sort_values(["length", "worker", "nth"], ascending=[False, True, True]) if frames else None
        if rows is None or rows.empty:
            return
        used: list[int] = []
        first = 0
        for i, length in enumerate(rows["length"].tolist()):
            # Lengths fall, so a sequence too full for this piece may still take a later one.
            k = next((k for k in range(first, len(used)) if used[k] + length <= capacity), len(used))
            if k == len(used):
                used.append(0)
            rows.iat[i, rows.columns.get_loc("offset")] = used[k]
            rows.iat[i, rows.columns.get_loc("sequence_id")] = rows.iat[i, rows.columns.get_loc("sequences")] + k
            used[k] += length
            while first < len(used) and used[first] == capacity:
                first += 1
        yield rows

    return pieces.repartition(1).mapInPandas(fill, pieces.schema)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All stored documents packed into sequences of 2048 tokens.

    ``tokenizer`` defaults to byte_bpe_50k.tiktoken in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    return pack(read(spark, folder, "documents"), tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
