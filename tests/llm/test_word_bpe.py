"""Word tokens and their decoding against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD, documents
from tokenizers import Tokenizer

from souk.llm import word_bpe

PIECES = [" ", "  ", "\n", "\x85", "'s", "'LL", "'", "don't", "ab", "Zz", "12", "漢字", "🙂", "é", "é", "İ", "ΑΣ", "!?", "<|endoftext|>", "<|startoftext|>", "\x1c", "\x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixed(count: int, seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice([*PIECES, chr(rng.randrange(32, 0x3000))]) for _ in range(count))


def test_equals_the_library(path):
    known, library = word_bpe.vocabulary(path), Tokenizer.from_file(path)
    texts = [t or "" for t in ODD] + [mixed(n, n) for n in range(300)] + ["a" * 50_000, "漢字" * 5_000, "ab" * 20_000 + " end"]
    for text in texts:
        ids = np.frombuffer(known.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert known.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_columns(spark, path):
    docs = documents(spark, ODD)
    made = docs.select("doc_id", "text", word_bpe.encode(docs["text"], path).alias("ids"))
    rows = made.select("text", "ids", word_bpe.decode(made["ids"], path).alias("back")).collect()
    library = Tokenizer.from_file(path)
    assert len(rows) == len(ODD)
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)
    assert documents(spark, []).select(word_bpe.encode(F.col("text"), path)).count() == 0


def test_refuses_other_kinds_of_file():
    with pytest.raises(ValueError):
        word_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
