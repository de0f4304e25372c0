"""Secrets in versioned text, scanned once per content and rule version.

Every text is a blob named by its SHA-256 digest. A ledger remembers which
blobs were scanned by which version of which rule. A run scans only the pairs
that the ledger lacks, adds them, and joins the findings back to every row that
holds the blob, so copies and unchanged versions cost nothing.
"""

from __future__ import annotations

import os
import re
import uuid

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.common import read
from souk.session import fresh_run_folder

# Rule -> (version, pattern, group whose length counts, least length). A match that is too short is dropped.
RULES = {
    "assign": (1, re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 1, 8),
    "access": (1, re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (1, re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
LEDGER = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"


def spans_of(text: str, rule: tuple) -> list[dict[str, int]]:
    """Start and end (code points, exclusive) of each match of a rule."""
    _, pattern, group, least = rule
    return [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text) if len(m[group]) >= least]


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """All entries under ``path``; none when nothing was written there yet."""
    try:
        return spark.read.schema(LEDGER).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def find_secrets(documents: DataFrame, ledger: str, rules: dict[str, tuple] = RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every document, scanning only what the ledger folder does not know.

    Returns one row per input row: ``id``, ``blob`` (digest of the text) and
    ``found``, an array of (start, place of the rule in ``rules``, rule, end) in
    that order. NULL and empty texts hold nothing; repeated rows are reported
    each. An empty table gives no rows. Other columns are ignored. New ledger
    entries go to a folder of their own under ``ledger``; running two scans on
    one ledger at once may scan a blob twice but gives the same findings.
    """
    spark = documents.sparkSession
    current = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule][0]).alias("version")) for rule in rules])
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = documents.select(F.sha2(content, 256).alias("blob"), content.alias("text"))
    blobs = blobs.groupBy("blob").agg(F.any_value("text").alias("text"))
    known = _ledger(spark, ledger).groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("done"))
    unseen = blobs.join(known, "blob", "left").select(
        "blob", "text", F.array_except(current, F.coalesce("done", F.array().cast("array<struct<rule:string,version:int>>"))).alias("todo")
    ).where(F.size("todo") > 0)

    @F.pandas_udf("array<struct<rule:string,version:int,spans:array<struct<start:int,end:int>>>>")
    def scanned(texts: pd.Series, missing: pd.Series) -> pd.Series:
        return pd.Series([
            [{"rule": r, "version": rules[r][0], "spans": spans_of(t, rules[r])} for r in todo.split(",")]
            for t, todo in zip(texts, missing)], dtype=object)

    entries = unseen.select("blob", F.explode(scanned("text", F.array_join("todo.rule", ","))).alias("entry")).select("blob", "entry.*")
    entries.write.parquet(os.path.join(ledger, f"scan-{uuid.uuid4().hex}"))

    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule, i)])
    findings = (
        _ledger(spark, ledger).where(F.size("spans") > 0)
        .join(F.broadcast(spark.createDataFrame([(r, v[0]) for r, v in rules.items()], "rule string, version int")), ["rule", "version"])
        .dropDuplicates(["blob", "rule"])
        .select("blob", F.explode(F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), order[F.col("rule")].alias("place"), F.col("rule").alias("rule"), s["end"].alias("end")))).alias("s"))
        .groupBy("blob").agg(F.array_sort(F.collect_list("s")).alias("found"))
    )
    rows = documents.select(F.col(id).alias("id"), F.sha2(content, 256).alias("blob"))
    none = F.array().cast("array<struct<start:int,place:int,rule:string,end:int>>")
    return rows.join(findings, "blob", "left").select(F.col("id").alias(id), "blob", F.coalesce("found", none).alias("found"))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of all stored documents: counts per rule, the spans and their digest.

    Without a ``ledger`` folder a new one is begun in the checkpoint folder.
    """
    found = find_secrets(read(spark, folder, "documents"), ledger or fresh_run_folder(spark, "secret-ledger"))
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("found", lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}") for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
