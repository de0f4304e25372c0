"""Invented documents for the text operators, with the odd rows that real tables hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, text_key string, `_id` int, spans int"


def words(count: int, seed: int, vocabulary: int = 400) -> str:
    """Invented prose of ``count`` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(count))


ODD = [None, "", " ", "\t\n", "one", "ONE", "Ünïcödé ß 漢字 🙂", "a" * 3000, words(30_000, 1)]


def documents(spark: SparkSession, texts: list[str | None], first: int = 1) -> DataFrame:
    """Documents with ids from ``first`` on, and columns whose names operators might use themselves."""
    rows = [(i, t, None, "web", len(t or ""), "x", None, i, 0) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)
