"""Personal data in text: fixed formats, plus identifiers found through the contexts they share.

E-mail addresses, IP addresses, card and phone numbers are recognised by their
format. These finds are the seeds of a bootstrap: each stands in a lexical
pattern, the word before and the word after it. Whatever else stands between
the same two words anywhere in the corpus is an instance of the pattern too, so
a pair of common words encloses far more ordinary text than seeds at every size
of the corpus. A pattern is trusted by the share of seeds and trusted values
among its instances, a value by the best of its other patterns. The other
instances of trusted patterns are reported.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import string
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from souk.llm.common import map_texts, read
from souk.session import store

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
# What a word may have before and after a value in it.
_LEAD = re.compile(r"\S*[:=(\[{<\"'](?=\S)")
_TRAIL = ".,;:!?)]}>\"'"
_NOT_DIGITS = re.compile(r"[^0-9]+")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
_SEED = StructType([StructField("before", StringType()), StructField("after", StringType()), StructField("value", LongType())])
_SLOT = StructType([StructField("pattern", IntegerType()), StructField("value", LongType()), *_SPAN.fields])


def _passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ so that a long run without one costs a single pass."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - (len(before) - len(before.rstrip(_LOCAL_PART)))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every value in a known format, by kind and then start."""
    spans = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


# Longer words are no context.
LONGEST_WORD = 80


def _key(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def _seeds(text: str) -> list[tuple[str, str, int]]:
    """The word before, the word after and the key of each value in a known format.

    A neighbour of more than ``LONGEST_WORD`` characters is no word that could
    announce anything, so such a value teaches no pattern.
    """
    known = known_spans(text)
    if not known:
        return []
    starts, ends = zip(*(m.span() for m in _WORD.finditer(text)))
    made = []
    for _, start, end in known:
        # A value may be part of a word; the rest of the word is then its neighbour.
        i = bisect.bisect_left(starts, start) - 1
        j = bisect.bisect_right(ends, end)
        before = (starts[i], min(ends[i], start)) if i >= 0 else (0, 0)
        after = (max(starts[j], end), ends[j]) if j < len(ends) else (0, 0)
        if max(before[1] - before[0], after[1] - after[0]) <= LONGEST_WORD:
            made.append((text[slice(*before)].lower(), text[slice(*after)].lower(), _key(text[start:end])))
    return made


class _Slots:
    """Finds what stands in the slots of patterns, given as before -> after -> (number, seeds).

    Every pattern is looked for by itself: its slot ends where its own second word
    first follows, whatever else stands between. A pattern is given up once as many
    other values as seeds were found in its slot: it cannot be trusted any more, the
    values found so far prove it, and no other pattern notices.
    """

    def __init__(self, patterns: dict[str, dict[str, tuple[int, int]]], max_words: int | None):
        self.patterns = {before: dict(afters) for before, afters in patterns.items()}
        self.max_words = max_words
        self.others: dict[int, set[int]] = {}

    def __call__(self, text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, str, int, int]]:
        words = text.split()
        low = [w.lower() for w in words]
        starts = [(-1, "", 0)] if "" in self.patterns else []
        for i, w in enumerate(low):
            if not w.isalnum() and (lead := _LEAD.match(w)) and lead[0] in self.patterns:
                starts.append((i - 1, lead[0], lead.end()))
            if w in self.patterns:
                starts.append((i, w, 0))
        if not starts:
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        covered = sorted((s, e) for _, s, e in known)
        made = []
        for i, before, skipped in starts:
            afters = self.patterns.get(before)
            if not afters:
                continue
            met = set()
            for j in range(i + 1, len(words) if self.max_words is None else min(i + 1 + self.max_words, len(words))):
                if j > i + 1 and low[j] == before:
                    break  # the slot starts anew
                trail = len(words[j]) - len(words[j].rstrip(_TRAIL))
                after = words[j][-trail:] if trail else low[j + 1] if j + 1 < len(low) else ""
                if after not in afters or after in met:
                    continue
                met.add(after)
                start, end = places[i + 1][0] + skipped, places[j][1] - trail
                at = bisect.bisect_left(covered, (end,)) - 1
                if start < end and (at < 0 or covered[at][1] <= start):
                    number, seeds = afters[after]
                    value = _key(" ".join(text[start:end].split()))
                    others = self.others.setdefault(number, set())
                    others.add(value)
                    made.append((number, value, "context", start, end))
                    if len(others) >= seeds:
                        del afters[after]
        return made


def _trusted(slots: DataFrame, patterns: DataFrame, rounds: int, min_confidence: float) -> DataFrame:
    """(pattern,) of the patterns that the graph of patterns and values comes to trust.

    ``patterns`` has the number of different seeds of each. Edges are distinct,
    so a text copied a thousand times speaks once.
    """
    edges = slots.select("pattern", "value").distinct()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("others")).join(patterns, "pattern").where("others < seeds")
    edges = store(edges.join(sizes, "pattern"), "contexts")
    confident = edges.withColumn("confidence", F.col("seeds") / (F.col("seeds") + F.col("others")))
    for _ in range(rounds - 1):
        # The two best patterns of each value: the second speaks for it in the best one.
        best = confident.groupBy("value").agg(
            F.slice(F.sort_array(F.collect_list(F.struct("confidence", "pattern")), False), 1, 2).alias("best"))
        trust = F.when(F.col("best")[0]["pattern"] != F.col("pattern"), F.col("best")[0]["confidence"]).otherwise(
            F.coalesce(F.get("best", F.lit(1))["confidence"], F.lit(0.0)))
        sums = edges.join(best, "value").groupBy("pattern").agg(F.sum(trust).alias("trust"))
        confident = edges.join(sums, "pattern").withColumn(
            "confidence", (F.col("seeds") + F.col("trust")) / (F.col("seeds") + F.col("others"))).drop("trust")
    return confident.where(F.col("confidence") >= min_confidence).select("pattern").distinct()


def personal_data(documents: DataFrame, rounds: int = 3, min_confidence: float = 0.8, max_words: int | None = 8,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data of every document.

    Returns one row per input row: ``id``, ``text_key`` (SHA-256 of the text),
    ``known`` (spans in a known format, by kind and start) and ``found`` (spans
    of kind "context" that stand in a trusted pattern, by start). A span is
    (kind, start, end) in code points, the end exclusive. A pattern needs more
    different known values than others and ``min_confidence`` mean trust; what
    stands in it has up to ``max_words`` words, or any number if that is None. NULL and empty texts have no
    spans; repeated rows are reported each. An empty table gives no rows. Other
    columns are ignored.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))

    def seeds() -> Callable[[list[str]], list[tuple]]:
        return lambda batch: [([dict(zip(_SEED.names, c)) for c in _seeds(t)],) for t in batch]

    seen = map_texts(texts.select("text"), "text", [StructField("seeds", ArrayType(_SEED))], seeds)
    # A pattern with a single seed cannot have more seeds than others and still find something.
    rows = seen.select(F.explode("seeds").alias("s")).select("s.*").groupBy("before", "after").agg(
        F.count_distinct("value").alias("seeds")).where("seeds > 1").orderBy("before", "after").collect()
    patterns: dict[str, dict[str, tuple[int, int]]] = {}
    for number, row in enumerate(rows):
        patterns.setdefault(row["before"], {})[row["after"]] = (number, row["seeds"])

    def make() -> Callable[[list[str]], list[tuple]]:
        slots = _Slots(patterns, max_words)

        def compute(batch):
            made = []
            for t in batch:
                known = known_spans(t)
                made.append((hashlib.sha256(t.encode()).hexdigest(), [dict(zip(_SPAN.names, s)) for s in known],
                             [dict(zip(_SLOT.names, s)) for s in slots(t, known)]))
            return made
        return compute

    scanned = store(map_texts(texts, "text", [
        StructField("text_key", StringType()), StructField("known", ArrayType(_SPAN)), StructField("slots", ArrayType(_SLOT)),
    ], make), "personal-data")
    slots = scanned.select("text_key", F.explode("slots").alias("s")).select("text_key", "s.*")
    counts = documents.sparkSession.createDataFrame([(n, row["seeds"]) for n, row in enumerate(rows)], "pattern int, seeds long")
    trusted = _trusted(slots, counts, rounds, min_confidence)
    found = store(
        slots.join(trusted, "pattern").select("text_key", "kind", "start", "end").distinct()
        .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("found")), "found-data")
    return scanned.join(found, "text_key", "left").select(
        F.col("id").alias(id), "text_key", "known", F.coalesce("found", F.array().cast(ArrayType(_SPAN))).alias("found"))


def _joined(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all stored documents: counts and digest of the known formats, and all spans.

    Spans found by context have a kind of their own and stand last.
    """
    spans = personal_data(read(spark, folder, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return spans.select("doc_id", *counts, F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
                        _joined(F.concat("known", "found")).alias("spans"))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every piece of personal data replaced by its kind in angle brackets.

    Columns and rows stay; NULL texts stay NULL. Overlapping spans are replaced
    as one, under the kind that starts first.
    """
    spans = personal_data(documents).select("text_key", F.to_json(F.concat("known", "found")).alias("spans")).where("spans <> '[]'")
    spans = store(spans.distinct(), "redactions")

    @F.pandas_udf("string")
    def replaced(texts, span_lists):
        return texts.combine(span_lists, _without)

    rows = documents.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_key"))
    old = F.col("row")[text]
    new = F.when(F.col("spans").isNull(), old).otherwise(replaced(old, F.col("spans"))).alias(text)
    # The spans grow with the corpus: joined by a shuffle at every size.
    return rows.join(spans.hint("merge"), "text_key", "left").select(*[new if c == text else F.col("row")[c].alias(c) for c in documents.columns])


def _without(text: str | None, spans: str | None) -> str | None:
    if text is None or spans is None:
        return text
    parts, at = [], 0
    for s in sorted(json.loads(spans), key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join(parts) + text[at:]
