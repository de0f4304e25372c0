"""Main text of web pages, with the template of each site deduced from its pages.

Pages of one host share a template. Every element and every text block of a page
is a token, and the pages it occurs on, with how often, form its occurrence
vector. Tokens with equal vectors form an equivalence class. The class of the
page skeleton (the elements that every page of the host has) is the outer
template; text blocks in that class are its fixed wording and are left out.
Elements that recur on the host's pages bound the slots, which hold the rest.

A slot is main text unless its element is named like a menu, an advertisement or
reader comments. Such a name is only a hint: one that would take nearly all the
text of pages without an article element is overruled.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.common import read
from souk.session import store

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|([^<]+|<)", re.DOTALL | re.IGNORECASE)
# Elements that run on inside a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements, and words of class, id or role, that hint at a slot beside the article.
ASIDE = frozenset("nav header footer aside form button select iframe svg menu dialog".split())
ASIDE_WORDS = re.compile(
    r"(?:^|[\s\"'_-])(?:ads?|advert(?:s|isement)?|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav|navigation|newsletter"
    r"|notice|popup|promo|related|share|sidebar|social|sponsor(?:ed)?)(?:$|[\s\"'_-])", re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Elements that never hold an article, however much text they have.
NEVER = frozenset("nav footer button select iframe svg menu".split())
# Elements that are text themselves: their ids name a topic, not a part of the page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WHOLE = frozenset("html body main".split())
# Elements that end when the next one of their name starts.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
NUMBER = re.compile("[0-9]+")


class Segment(NamedTuple):
    """A piece of text and the hinted elements around it, outermost first."""

    text: str
    hints: tuple[int, ...]
    linked: bool


class Page(NamedTuple):
    """A page's elements (keys, repeated as they occur), text blocks and the hints around each article or main element."""

    elements: list[int]
    blocks: list[list[Segment]]
    articles: list[tuple[int, ...]]


def _closed(tokens: list[re.Match]) -> set[int]:
    """Positions of the start tags that have an end tag of their own."""
    closed, open_tags, count = set(), [], Counter()
    for i, m in enumerate(tokens):
        name = m[3] and m[3].lower()
        if not name or name in EMPTY:
            continue
        if not m[2]:
            open_tags.append((name, i))
            count[name] += 1
        elif count[name]:
            while True:
                last, at = open_tags.pop()
                count[last] -= 1
                if last == name:
                    closed.add(at)
                    break
    return closed


def parsed(page: str) -> Page:
    """All of a page: nothing is left out but scripts, styles and the like.

    An element's key is made of its place among the elements around it and its own
    names, with numbers in them levelled.
    """
    tokens = list(TOKEN.finditer(page))
    closed = _closed(tokens)
    made, block = Page([], [], []), []
    stack = [("", 0, (), True, False)]  # name, place, hints, whether it has an end tag, whether it is in a link
    count: Counter = Counter()

    def end_block() -> None:
        if any(not s.text.isspace() for s in block):
            made.blocks.append(block.copy())
        block.clear()

    def pop() -> str:
        name = stack.pop()[0]
        count[name] -= 1
        return name

    for i, m in enumerate(tokens):
        name = m[3] and m[3].lower()
        if m[5]:
            block.append(Segment(m[5], stack[-1][2], stack[-1][4]))
        elif name == "br":
            block.append(Segment(" ", stack[-1][2], False))
        elif name:
            if name not in INLINE:
                end_block()
            if m[2]:
                while count[name] and pop() != name:
                    pass
                continue
            if name in ("article", "main"):  # an article ends what was left open before it
                while len(stack) > 1 and not stack[-1][3] and stack[-1][0] not in WHOLE:
                    pop()
            elif name in SIBLINGS and stack[-1][0] == name:
                pop()
            _, place, hints, _, linked = stack[-1]
            place = zlib.crc32(name.encode(), place)
            names = NAMED.findall(m[4]) if "=" in m[4] else []
            key = _key(f"{place} {name} {NUMBER.sub('0', ' '.join(names))}") if names else place
            made.elements.append(key)
            if name in EMPTY:
                continue
            if name not in WHOLE and name not in HEADINGS and (
                    (name in ASIDE and not (name == "header" and count["article"])) or any(ASIDE_WORDS.search(n) for n in names)):
                # Keys of elements that never hold an article are odd, all others even.
                hints += (key | 1 if name in NEVER else key & ~1,)
            if name in ("article", "main"):
                made.articles.append(hints)
            stack.append((name, place, hints, i in closed, linked or name == "a"))
            count[name] += 1
    end_block()
    return made


def _text(block: list[Segment]) -> str:
    return " ".join(html.unescape("".join(s.text for s in block)).split())


def _overruled(amounts: dict[tuple[int, ...], int]) -> set[int]:
    """The hinted elements that hold nearly all the text, given the amount of text within each row of hints."""
    overruled: set[int] = set()
    while True:
        held: Counter = Counter()
        for hints, n in amounts.items():
            held[next((h for h in hints if h not in overruled), None)] += n
        free = held.pop(None, 0)
        most = max((h for h in held if not h & 1), key=lambda h: (held[h], h), default=None)
        if most is None or held[most] <= 9 * free:
            return overruled
        overruled.add(most)


def _amounts(page: Page, slots: set[int] | None, wording: set[int]) -> dict[tuple[int, ...], int]:
    """Amount of text outside links within each row of hints; nothing if an article element stands outside all hints."""
    def known(hints):
        return hints if slots is None else tuple(h for h in hints if h in slots)

    amounts: Counter = Counter()
    if all(known(hints) for hints in page.articles):
        for block in page.blocks:
            if not wording or _key(_text(block)) not in wording:
                for s in block:
                    if not s.linked:
                        amounts[known(s.hints)] += len(s.text.strip())
    return amounts


def _key(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode(), digest_size=8).digest(), "little", signed=True)


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))


def templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """(host, wording, slots): keys of the fixed text blocks and of the recurring elements of each host.

    ``pages`` has host and html. Vectors are compared by a sum over pages of the
    page's hash times the count, which combines in any order, so a host with
    very many pages is never gathered. A block that stands several times on
    every page has a multiple of the skeleton's vector and belongs to it too.
    A host needs ``min_pages`` different pages. An element recurs if it is on as
    many pages and on a hundredth of the host's, which bounds a template's size.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, sums = batch.slice(start, 256), {}
                for host, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    page = parsed(text)
                    if not page.blocks:
                        continue
                    whole = _key(text)
                    found = Counter(("element", e) for e in page.elements)
                    found.update(("slot", h) for h in {h for b in page.blocks for s in b for h in s.hints})
                    found.update(("wording", _key(_text(b))) for b in page.blocks)
                    found["page", whole] = 1
                    for (kind, token), n in found.items():
                        total = sums.setdefault((host, kind, token), [0, 0])
                        total[0] += (whole & 0x7FFFFFFF) * n
                        total[1] += 1
                if sums:
                    rows = zip(*((*key, *total) for key, total in sums.items()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(rows, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                        ["host", "kind", "token", "vector", "pages"])

    found = pages.mapInArrow(tokens, "host string, kind string, token long, vector long, pages long")
    classes = store(found.groupBy("host", "kind", "token").agg(F.sum("vector").alias("vector"), F.sum("pages").alias("pages")), "tokens")
    skeleton = classes.groupBy("host").agg(
        F.max(F.when(F.col("kind") == "element", F.struct("pages", (-F.col("vector")).alias("vector")))).alias("top"),
        F.count_if(F.col("kind") == "page").alias("different")).where(F.col("different") >= min_pages)
    fixed = (F.col("kind") == "wording") & (F.col("pages") == F.col("top.pages")) & (F.col("vector") % F.col("top.vector") == 0)
    recurs = (F.col("kind") == "slot") & (F.col("pages") >= min_pages) & (F.col("pages") * 100 >= F.col("top.pages"))
    return classes.where("kind IN ('wording', 'slot')").join(skeleton, "host", "right").groupBy("host").agg(
        F.collect_list(F.when(fixed, F.col("token"))).alias("wording"), F.collect_list(F.when(recurs, F.col("token"))).alias("slots"))


def _overruled_hints(hosted: DataFrame) -> DataFrame:
    """(host, overruled): the hints that each host's pages without an article element overrule together."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, text, wording, slots in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(host, list(hints), n) for hints, n in _amounts(parsed(text), set(slots), set(wording)).items()]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.list_(pa.int64()), pa.int64()))], ["host", "hints", "n"])

    @F.udf("array<long>")
    def judged(amounts):
        return sorted(_overruled({tuple(a["hints"]): a["n"] for a in amounts}))

    amounts = hosted.where("size(slots) > 0").select("host", "html", "wording", "slots").mapInArrow(
        measured, "host string, hints array<long>, n long")
    return amounts.groupBy("host", "hints").agg(F.sum("n").alias("n")).groupBy("host").agg(
        F.collect_list(F.struct("hints", "n")).alias("amounts")).select("host", judged("amounts").alias("overruled"))


def _main(text: str, wording: list[int] | None, slots: list[int] | None, overruled: list[int] | None) -> str:
    page = parsed(text)
    fixed, known, lifted = (set() if keys is None else set(keys) for keys in (wording, slots, overruled))
    # The host's pages have judged the elements that recur on them.
    if not all(any(h in known for h in hints) for hints in page.articles):
        lifted = set()
    aside = {h for b in page.blocks for s in b for h in s.hints} - lifted
    # The others are judged by this page alone, by the text that is left.
    own: Counter = Counter()
    for hints, n in _amounts(page, None, fixed).items():
        if aside.isdisjoint(known.intersection(hints)):
            own[tuple(h for h in hints if h not in known)] += n
    aside -= _overruled(own)
    kept = (_text([s for s in b if aside.isdisjoint(s.hints)]) for b in page.blocks if not fixed or _key(_text(b)) not in fixed)
    return "\n".join(t for t in kept if t)


def main_text(pages: DataFrame, min_pages: int = 5, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """Replace the page by ``out``: its main text, one line per block.

    NULL and empty pages have an empty text; pages without a readable host form
    a host of their own; repeated rows are each extracted. An empty table gives
    no rows. Other columns stay; a column that is named like ``out`` already is an error.
    """
    if out in pages.columns and out != page:
        raise ValueError(f"the pages have a column {out}; name another with out=")
    hosted = pages.select(F.struct("*").alias("row"), _host(F.col(url)).alias("host"), F.coalesce(F.col(page), F.lit("")).alias("html"))
    found = store(templates(hosted.select("host", "html"), min_pages), "templates")
    overruled = _overruled_hints(hosted.select("host", "html").join(found, "host"))
    found = store(found.join(overruled, "host", "left"), "templates")

    @F.pandas_udf("string")
    def extracted(texts: pd.Series, wording: pd.Series, slots: pd.Series, overruled: pd.Series) -> pd.Series:
        return pd.Series([_main(*row) for row in zip(texts, wording, slots, overruled)], dtype=object)

    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in (page, out)]
    return hosted.join(found, "host", "left").select(*kept, extracted("html", "wording", "slots", "overruled").alias(out))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all stored pages."""
    texts = main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
