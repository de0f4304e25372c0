"""Near-duplicate groups against all pairs of plainly computed fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from rows import ODD, documents, words

from souk.llm import simhash


def plain_fingerprint(text: str | None, span: int = 4) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not found:
        return 0
    shingles = [" ".join(found[i : i + span]) for i in range(max(1, len(found) - span + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int, str | None]], distance: int = 4) -> dict[int, tuple[str, int]]:
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (f"{prints[i]:016x}", root(i)) for i in ids}


def edited(text: str, edits: int, seed: int) -> str:
    rng, parts = random.Random(seed), text.split()
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = f"new{rng.randrange(99)}"
    return " ".join(parts)


def test_groups_equal_those_of_all_pairs(spark):
    bases = [words(300, s) for s in range(12)]
    texts = ODD + [edited(b, k, 7 * k) for b in bases for k in range(9)] + [b.upper() for b in bases]
    expected = plain_groups(list(enumerate(texts, 1)))
    found = {r[0]: (r[1], r[2]) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert found == expected
    sizes = [sum(1 for _, c in expected.values() if c == root) for root in {c for _, c in expected.values()}]
    assert max(sizes) > 4 and len(sizes) > 12


def test_links_of_random_fingerprints_reach_every_near_pair(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for v in values for _ in range(4)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in values], "print long")
    roots = {r[0]: r[1] for r in simhash.connected_components(simhash.near_links(frame, 4)).collect()}
    for a in values:
        for b in values:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                assert roots.get(a, a) == roots.get(b, b)


def test_one_document_of_each_group_stays(spark):
    base = words(200, 5)
    docs = documents(spark, [base, base.upper(), words(200, 6), None, ""])
    docs = docs.union(docs.where("doc_id = 3").selectExpr("cast(null as long)", *docs.columns[1:]))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 4]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
