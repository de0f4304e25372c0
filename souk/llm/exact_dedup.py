"""Exact duplicates of whole texts, found in three combining steps that never gather a hot text.

Equal texts are first combined inside each task, then within salted digest
groups, then the winners of the salts are combined over the whole table. Each
step groups on the full text, so equality never rests on a digest alone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.common import read, without
from souk.session import store


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(documents: DataFrame, salts: int = 16, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Name for every row the row that stays of all rows with an equal text.

    Returns one row per input row: ``id``, ``keep_id`` (the largest id of the
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. NULL and empty texts are equal. Of rows that repeat both id and text
    exactly one is kept. A NULL id sorts below every other. An empty table
    gives no rows. Other columns are ignored.
    """
    rows = documents.select(F.col(id).alias("id"), normalised(F.col(text)).alias("text"))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    winners = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("text_sha256", "salt", "text")  # combined in each task, then per salt
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("text_sha256", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("text_sha256", "keep_id", "group_size")
    )
    # Two texts under one digest would make the lookup below ambiguous: stop instead of merging them.
    winners = store(winners, "exact-groups")
    clashes = winners.groupBy("text_sha256").count().where("count > 1").limit(1).count()
    if clashes:
        raise ValueError("two different texts share a SHA-256 digest")
    repeats = rows.groupBy("text_sha256", "id").agg(F.count("*").alias("repeats"))
    return (
        repeats.join(winners, "text_sha256")
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
        .select(
            F.col("id").alias(id), "keep_id", "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
            "text_sha256",
        )
    )


def without_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated texts, all columns of the row that stays unchanged."""
    decided = exact_duplicates(documents, id=id, text=text)
    dropped = decided.groupBy(F.struct(F.col(id).alias("id"), F.col("text_sha256").alias("sha")).alias("key")).agg(
        F.max("kept").alias("kept")).where("not kept")
    rows = documents.select(
        F.struct("*").alias("row"),
        F.struct(F.col(id).alias("id"), F.sha2(normalised(F.col(text)), 256).alias("sha")).alias("key"))
    # Rows that repeat both id and text leave one; the same shuffle serves the join.
    return without(rows.dropDuplicates(["key"]), store(dropped, "copies"), "key").select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all stored documents."""
    return exact_duplicates(read(spark, folder, "documents"))
