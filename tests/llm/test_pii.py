"""Personal data: fixed formats against plain patterns, contexts that the corpus teaches, redaction."""

from __future__ import annotations

import re

import pytest
from rows import ODD, documents

from souk.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for n, c in enumerate(reversed(digits)):
        total += int(c) if n % 2 == 0 else sum(divmod(2 * int(c), 10))
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    made = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]()
            if good:
                made.append((kind, *m.span()))
    return made


# Invented values, made up for this test.
TEXTS = [
    "write to ann.lee@example.org or a@b@c.de, not to x@y or .@-.-", "é@é.com a@é.com aé@b.com @a.b a@b..c a@b.c.",
    "host 10.0.0.1 and 1.2.3.4.5.6.7.8 but 300.1.1.1, 01.002.0003.4", "card 4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111",
    "call +1 (555) 010-9999 or +49 30 12345678901234567, ++4 0-1234567.", "+1 2 3 4 5 6 7 8 9", "0" * 5000 + ".1.1.1", "4" * 5000 + "@" * 50,
]


@pytest.mark.parametrize("text", TEXTS)
def test_known_formats(text):
    assert pii.known_spans(text) == plain_spans(text)


def test_contexts_reveal_other_identifiers(spark):
    # Invented numbers: most customer lines hold a valid phone number, some a local one that no format covers.
    taught = [f"customer phone +1 555 010 {1000 + i} please" for i in range(40)]
    hidden = ["customer phone 555 010 7777 please", "Customer PHONE 555-010-8888 please"]
    other = [f"order total {5550000000 + i} units" for i in range(40)]
    rows = pii.personal_data(documents(spark, taught + hidden + other + ODD)).collect()
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["found"]] for r in rows if r["found"]}
    assert found == {41: [(15, 27)], 42: [(15, 27)]}
    assert len(rows) == 82 + len(ODD)


def test_trust_does_not_grow_with_the_corpus(spark):
    # Invented numbers between two common words, which mostly enclose ordinary words.
    few = [f"the +1 555 010 {1000 + i} the" for i in range(6)] + ["the 4111111111111112 the"] + [f"the word{i} the" for i in range(9)]
    many = few + [f"the +1 555 011 {1000 + i} the" for i in range(60)] + [f"the other{i} the" for i in range(90)]
    for texts in (few, many):
        assert not any(r["found"] for r in pii.personal_data(documents(spark, texts)).collect())


def test_a_value_is_not_judged_by_the_pattern_it_stands_in(spark):
    # Invented numbers: six of ten values are known, and nothing else speaks for the other four.
    texts = [f"ref +1 555 010 {1000 + i} end" for i in range(6)] + [f"ref 55501{i} end" for i in range(10, 14)]
    assert not any(r["found"] for r in pii.personal_data(documents(spark, texts)).collect())


def test_identifiers_with_letters(spark):
    # Invented identifiers in forms that no format covers.
    hidden = ["X12AB3456", "DE00 1234 5678 9012 3456 00", "ann at example dot org"]
    texts = [f"reach: ann{i}@example.org today" for i in range(20)] + [f"Reach: {h} today" for h in hidden]
    made = pii.redact(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in made] == ["reach: <email> today"] * 20 + ["Reach: <context> today"] * 3


def test_redaction(spark):
    docs = documents(spark, ["mail ann@example.org now", None, "", "plain"])
    made = pii.redact(docs)
    assert made.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in made.collect()} == {1: "mail <email> now", 2: None, 3: "", 4: "plain"}
    assert pii.redact(documents(spark, [])).count() == 0


def test_any_split_gives_the_same_spans(spark):
    """Patterns that fail early in one task must not change what others find."""
    # Invented numbers. "code _ end" is reliable; "code _ or" encloses more words than numbers and stands before it.
    texts = [f"code +1 555 010 {1000 + i} end" for i in range(30)] + [f"code +1 555 011 {1000 + i} or" for i in range(3)]
    texts += [f"code w{i} or X{i}-77 end" for i in range(4)] + ["code 55-A end"] + ["x" * 500 + " +1 555 010 1234 " + "y" * 500] * 3
    docs = documents(spark, texts)

    def found(rows):
        return {r["doc_id"]: r["found"] for r in pii.personal_data(rows).collect()}

    once = found(docs.coalesce(1))
    assert once[38] and len(once) == len(texts)
    assert once == found(docs.orderBy("doc_id", ascending=False).coalesce(1)) == found(docs.repartition(8)) == found(docs.repartition(64))


def test_long_identifiers(spark):
    # Invented identifiers of eleven parts.
    long = " ".join(f"{i:02d}" for i in range(11))
    docs = documents(spark, [f"reach: ann{i}@example.org today" for i in range(20)] + [f"reach: {long} today"])
    assert not pii.personal_data(docs).where("doc_id = 21 and size(found) > 0").count()
    assert pii.personal_data(docs, max_words=None).where("doc_id = 21 and size(found) = 1").count()
