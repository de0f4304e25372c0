"""Repeated strings against a dictionary of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from rows import ODD, documents, words

from souk.llm import repeats, suffixes


def plain(texts: list[str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    made = {}
    for n, d in enumerate(data, 1):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        made[n] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g))
    return made


def corpus(length: int) -> list[str | None]:
    rng, base = random.Random(4), words(3000, 9)
    shared = [words(60, 100 + s) for s in range(6)]
    texts = [words(200, s) for s in range(30)]
    for i in range(60):  # passages at random places, whole and cut off by a few bytes
        passage = rng.choice(shared)
        cut = rng.randrange(0, 30)
        k = rng.randrange(len(texts[i % 30]))
        texts[i % 30] = texts[i % 30][:k] + passage[cut:] + texts[i % 30][k:]
    texts += [base[:length], base[:length], base[100 : 100 + length - 1], base[90 : 90 + length + 1], "ab" * length, "é" * length, "x" * (length - 1)]
    texts += [words(40, 77) + words(40, 78) + words(40, 77), "aab" * 5 + base[500:900] + "q", "aab" * 5 + base[500:900] + "r"]
    return texts


@pytest.mark.parametrize("length", [200, 64])
def test_removed_bytes_equal_those_of_all_windows(spark, length):
    texts = [t for t in ODD if len(t or "") < 5000] + corpus(length)
    texts += texts[-3:]
    expected = plain(texts, length)
    found = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in repeats.without_repeats(documents(spark, texts), length).collect()}
    assert found == expected
    assert sum(v[1] for v in expected.values()) > 5000


def test_sorted_suffixes():
    rng = random.Random(8)
    for _ in range(60):
        text = bytes(rng.choice(b"abA\x00\xff") for _ in range(rng.randrange(1, 200))) + b"\0\xff" + bytes(50)
        wanted = np.array([rng.random() < 0.7 for _ in range(len(text) - 52)] + [False] * 52)
        order = suffixes.sorted_suffixes(text, wanted, 50)
        assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
        strings = [text[i : i + 50] for i in order]
        assert strings == sorted(strings)


def test_empty_table(spark):
    assert repeats.without_repeats(documents(spark, [])).count() == 0
