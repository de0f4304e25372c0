"""Byte-level BPE of whole texts, encoded in halves that are joined at the seam.

A text is halved until its parts are short, and the parts are encoded apart.
Tokens near a cut may be wrong, because the cut may split a word. Two
neighbours are therefore joined by encoding again a window around the seam. It
grows on both sides until it ends where white space follows another character:
no token ever reaches over such a place, so the tokens outside the window are
those of the whole text. Decoding is plain concatenation, which needs no seam.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.common import read

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_END = re.compile(rf"(?<=[^{WHITE}])(?=[{WHITE}])")
LEAF = 1024
WINDOW = 32
IDS_AT_ONCE = 1 << 16


class Vocabulary:
    """Byte strings and their ranks, read from a file of base64 strings and numbers."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
        self.strings = {rank: string for string, rank in ranks.items()}
        self.part = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the names of special tokens are plain text."""
        if len(text) <= LEAF:
            return self.part(text)
        seam = len(text) // 2
        return self._joined(text, seam, self.encode(text[:seam]), self.encode(text[seam:]))

    def _joined(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        """The tokens of ``text`` from those of its parts before and after ``seam``."""
        start, end = _window(text, seam)
        kept = self._tokens_over(reversed(left), text[start:seam])
        skipped = self._tokens_over(right, text[seam:end])
        return left[: len(left) - kept] + self.part(text[start:end]) + right[skipped:]

    def _tokens_over(self, tokens, text: str) -> int:
        """How many of the first tokens make up the bytes of ``text``."""
        size, count = len(text.encode()), 0
        for token in tokens:
            if size <= 0:
                break
            size -= len(self.strings[token])
            count += 1
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for, concatenated up the tree of halves."""
        if len(ids) <= IDS_AT_ONCE:
            return b"".join(map(self.strings.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _window(text: str, seam: int) -> tuple[int, int]:
    """The smallest window around ``seam`` found by doubling whose ends no token reaches over."""
    start, end, size = None, None, WINDOW
    while start is None or end is None:
        if start is None:
            ends = [m.start() for m in WORD_END.finditer(text, max(0, seam - size), min(len(text), seam + 1)) if m.start() <= seam]
            start = ends[-1] if ends else 0 if size >= seam else None
        if end is None:
            found = WORD_END.search(text, seam, min(len(text), seam + size))
            end = found.start() if found else len(text) if seam + size >= len(text) else None
        size *= 2
    return start, end


_loaded: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per process."""
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def encode(text: Column, path: str) -> Column:
    """Token ids of whole texts as a binary of little-endian unsigned 32-bit integers; NULL is empty."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        known = vocabulary(path)
        return pd.Series([np.array(known.encode(t or ""), "<u4").tobytes() for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes behind a binary of token ids; NULL is empty."""

    @F.pandas_udf("binary")
    def decoded(lists: pd.Series) -> pd.Series:
        known = vocabulary(path)
        return pd.Series([known.decode(np.frombuffer(i or b"", "<u4")) for i in lists], dtype=object)

    return decoded(ids)


def document_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Number and digest of the tokens of every stored document, and digest of the decoded bytes.

    ``path`` defaults to byte_bpe_50k.tiktoken in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = read(spark, folder, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    return tokens.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
