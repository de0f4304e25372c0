"""BPE of whole texts by a priority queue of merges over linked symbols.

A word starts as a chain of single symbols. All neighbouring pairs that the
vocabulary can merge wait in a queue, lowest rank first, leftmost first among
equals. Merging a pair relinks its neighbours and queues the two new pairs. An
entry whose symbols have changed since is skipped when it comes up. A word of n
symbols takes n log n steps, however long it is.

The vocabulary is a file of the ``tokenizers`` library, which also normalises
words and splits them into pieces. Latin words of letters only are simply put in
lower case, which comes to the same.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm.bpe import WHITE
from souk.llm.common import read

# Strings kept with their tokens, and the longest string kept.
KNOWN_STRINGS, KNOWN_LENGTH = 1 << 19, 64
# Letters before this one are composed and have one lower-case form each.
PAST_LATIN = "\u0250"
SPLIT = re.compile(f"[^{WHITE}]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself where it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(256 + n) for n, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class Known(dict):
    """From strings to their token ids as bytes, worked out by ``tokens`` when first asked for."""

    def __init__(self, tokens: Callable[[str], bytes]):
        super().__init__()
        self.tokens = tokens

    def __missing__(self, string: str) -> bytes:
        ids = self.tokens(string)
        if len(string) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_STRINGS:
                self.clear()
            self[string] = ids
        return ids


class Vocabulary:
    """The merges, special tokens and text rules of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        unmet = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        if model["type"] != "BPE" or unmet or stated["decoder"] or stated["post_processor"]:
            raise ValueError(f"{path} asks for more than merges, added tokens and an end of word")
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {self.ids[a] << 32 | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [self.ids[a + b] for a, b in pairs]
        added = {t["content"]: t["id"] for t in stated["added_tokens"]}
        if any(t[k] for t in stated["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self.added = {content: np.array([i], "<u4").tobytes() for content, i in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.strings = {i: s for s, i in self.ids.items()} | {i: s for s, i in added.items()}
        rules = Tokenizer.from_file(path)
        self.normalise, self.split = rules.normalizer, rules.pre_tokenizer
        self.pieces = Known(self.merged)
        self.words = Known(self.joined)

    def joined(self, word: str) -> bytes:
        """Token ids of a word, whose pieces are merged apart."""
        if word.isalpha() and max(word) < PAST_LATIN:
            word = word.lower()
            if word.isalpha():
                return self.pieces[word.encode().decode("latin-1").translate(BYTE_LETTERS)]
        return b"".join([self.pieces[piece] for piece, _ in self.split.pre_tokenize_str(self.normalise.normalize_str(word))])

    def merged(self, piece: str) -> bytes:
        """Token ids of one piece: its symbols after all merges."""
        symbols = [*map(self.ids.get, piece[:-1]), self.ids.get(piece[-1] + self.end)]
        # Symbols that the vocabulary lacks are left out.
        tokens = [s for s in symbols if s is not None]
        size, rank_of, made = len(tokens), self.ranks.get, self.made
        # The rank of each symbol with its right neighbour, -1 if they do not merge.
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(tokens, tokens[1:])]
        # A queue entry is a rank and the place of its left symbol, in one number.
        queue = [rank * size + at for at, rank in enumerate(ranks) if rank >= 0]
        if not queue:
            return array("I", tokens).tobytes()
        heapq.heapify(queue)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        while queue:
            rank, at = divmod(heapq.heappop(queue), size)
            if ranks[at] != rank:
                continue
            gone, left = after[at], before[at]
            right = after[at] = after[gone]
            token = tokens[at] = made[rank]
            ranks[at] = -1
            if right < size:
                ranks[gone] = -1
                before[right] = at
                rank = ranks[at] = rank_of(token << 32 | tokens[right], -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * size + at)
            if left >= 0:
                rank = ranks[left] = rank_of(tokens[left] << 32 | token, -1)
                if rank >= 0:
                    heapq.heappush(queue, rank * size + left)
        left, kept = 0, []
        while left < size:
            kept.append(tokens[left])
            left = after[left]
        return array("I", kept).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.split_added.split(text) if self.split_added else [text]
        made = []
        for odd, piece in enumerate(pieces):
            if odd % 2:
                made.append(self.added[piece])
            else:
                made += map(self.words.__getitem__, SPLIT.findall(piece))
        return b"".join(made)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings of the ids, one blank between them; unknown ids are left out."""
        return " ".join(filter(None, map(self.strings.get, ids.tolist())))


_loaded: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per process."""
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def encode(text: Column, path: str) -> Column:
    """Token ids of whole texts as a binary of little-endian unsigned 32-bit integers.

    NULL and empty texts have none. Names of special tokens in a text are those
    tokens, as in the library.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        known = vocabulary(path)
        return pd.Series([known.encode(t or "") for t in texts], dtype=object)

    return encoded(text)


def decode(ids: Column, path: str) -> Column:
    """The text behind a binary of token ids; NULL is empty."""

    @F.pandas_udf("string")
    def decoded(lists: pd.Series) -> pd.Series:
        known = vocabulary(path)
        return pd.Series([known.decode(np.frombuffer(i or b"", "<u4")) for i in lists], dtype=object)

    return decoded(ids)


def document_word_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Number and digest of the word tokens of every stored document, and digest of the decoded text.

    ``path`` defaults to word_bpe_49k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = read(spark, folder, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    return tokens.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))
