"""Tokens against the tokenizer library, the round trip, and sequences that hold every token once."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from rows import ODD, documents, words
from tokenizers import Tokenizer

from souk.llm import bpe, packing

PIECES = [" ", "  ", "\n", "\r\n", "\t", " ", " ", "'s", "'", "don't", "ab", "Zz", "12", "漢字", "🙂", "é", "é", "!?", "<|endoftext|>", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def mixed(count: int, seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(PIECES) for _ in range(count))


def test_tree_encoding_equals_encoding_at_once(folder):
    known = bpe.vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    texts = [t or "" for t in ODD] + [mixed(4000, s) for s in range(20)] + [" " * 9000, "x " * 5000, "\n" * 3000 + "end", "ab" * 5000]
    for text in texts:
        ids = known.encode(text)
        assert ids == known.part(text) == library.encode(text, add_special_tokens=False).ids
        assert known.decode(np.array(ids, "<u4")) == text.encode()


def test_columns(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    docs = documents(spark, ODD)
    rows = docs.select("text", bpe.encode(docs["text"], path).alias("ids")).select("text", "ids", bpe.decode("ids", path).alias("back")).collect()
    assert [bytes(r["back"]).decode() for r in rows] == [r["text"] or "" for r in rows]


@pytest.mark.parametrize("capacity", [2048, 100])
def test_sequences_hold_every_token_once(spark, folder, capacity):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    texts = ODD + [words(5 * i % 997, i) for i in range(300)] + ["a <|endoftext|> b", "<|endoftext|>" * 3, "<|endoftext| >  \n<|endoftext|>\n x"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(documents(spark, texts), path, capacity=capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts, 1):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    used = 0
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= capacity
        used += at
    assert used > 0.95 * capacity * (len(sequences) - 3)


def test_empty_table(spark, folder):
    assert packing.pack(documents(spark, []), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
