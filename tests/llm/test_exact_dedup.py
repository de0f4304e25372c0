"""Exact duplicates against a plain grouping."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from rows import ODD, documents

from souk.llm import exact_dedup


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_a_plain_grouping(spark):
    texts = ODD + ["Same text", "same TEXT", "same text ", "ÄB", "äB", "äb"] + ["hot"] * 500
    groups = defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups[lowered(t)].append(i)
    expected = sorted(
        (i, max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest())
        for i, t in enumerate(texts, 1))
    assert sorted(tuple(r) for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()) == expected


def test_rows_repeated_whole_leave_one(spark):
    docs = documents(spark, ["a", "A", "b", None])
    docs = docs.union(docs)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == 8 and sum(r["kept"] for r in found) == 3
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r[:2]) for r in kept.collect()) == [(2, "A"), (3, "b"), (4, None)]


def test_missing_ids_and_empty_table(spark):
    docs = documents(spark, ["x", "x", "y"]).selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text")
    assert sorted((r["doc_id"] or 0, r["keep_id"]) for r in exact_dedup.exact_duplicates(docs).collect()) == [(0, 2), (2, 2), (3, 3)]
    assert exact_dedup.without_copies(documents(spark, [])).count() == 0
