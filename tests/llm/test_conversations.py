"""Repaired conversations against trying out every way to edit them. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from souk.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, fault string, id int"
ROLES = ["user", "assistant", "system", "tool", "", None]
TEXTS = ["Yes.", "No", "What?", "", " \t\n", None, "Fine!  ", "ok ok"]


def made_up(conversation: int, length: int, rng: random.Random) -> list[tuple]:
    """Turns with gaps, repeated numbers and NULLs."""
    return [(conversation, rng.choice([n, n, n, n + 1, None]), rng.choice(ROLES[:2] * 3 + ROLES), rng.choice(TEXTS[:3] * 2 + TEXTS), 0, "x", None)
            for n in range(length)]


def key(turn: tuple) -> tuple:
    return tuple((v is not None, v if v is not None else 0) for v in turn[1:4])


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, _, role, text, *_ in turns:
        shown = (text or "").strip(" \t\n\x0b\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def ways(turns: list[tuple], found: list[str | None], at: int = 0, last: str = ""):
    """Every (cost, edits, repaired turns) worth trying, from turn ``at`` on."""
    due = {"": "user", "system": "user", "assistant": "user", "user": "assistant"}
    if last in ("", "assistant") and at == len(turns):
        yield 0, "", []
    for inserts in range(3):
        first = []
        state = last
        for _ in range(inserts):
            state = due[state]
            first.append((state, ""))
        if at == len(turns):
            if inserts and state == "assistant":
                yield 2 * inserts, "I" * inserts, first
            continue
        _, _, role, text, *_ = turns[at]
        options = [(3, "D", [], state)]
        if found[at] in (None, "truncated"):
            more = int(found[at] == "truncated")
            options.append((2 + more, "R", [(due[state], text)], due[state]))
            if role == due[state] or (role == "system" and state == ""):
                options.append((more, "K", [(role, text)], role))
        for cost, edit, kept, after in options:
            for rest, edits, more_turns in ways(turns, found, at + 1, after):
                yield 2 * inserts + cost + rest, "I" * inserts + edit + edits, first + kept + more_turns


def plain(turns: list[tuple]) -> tuple:
    turns = sorted(turns, key=key)
    found = faults(turns)
    cost, edits, kept = min(ways(turns, found), key=lambda w: w[:2])
    numbers = {t[1] for t in turns if t[1] is not None}
    initials = [(t[2] or "-")[:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    lines = "\n".join(f"{role}:{text}" for role, text in kept)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, found.count("blank"), found.count("duplicate"),
            found.count("truncated"), illegal, cost, edits, hashlib.sha256(lines.encode()).hexdigest()), kept


@pytest.mark.parametrize("block", [1 << 16, 4])
def test_equals_trying_every_way(spark, block):
    rng = random.Random(7)
    rows = [t for c in range(300) for t in made_up(c if c else None, rng.randrange(1, 6), rng)]
    rng.shuffle(rows)
    edited = conversations.edits(spark.createDataFrame(rows, SCHEMA), block=block).cache()
    audits = {r["conv_id"]: tuple(r)[1:] for r in conversations.audit(edited).collect()}
    texts = {}
    for r in sorted(conversations.repaired(edited).collect(), key=lambda r: (r["place"], r["part"])):
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    by_id = {c: list(t) for c, t in groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), key=lambda r: r[0])}
    assert audits.keys() == by_id.keys()
    for c, turns in by_id.items():
        wanted, kept = plain(turns)
        assert audits[c] == wanted
        assert texts.get(c, []) == kept
    edited.unpersist()


def test_long_conversations(spark):
    """One conversation over many blocks, with long runs of equal turns."""
    rng = random.Random(3)
    turns = []
    while len(turns) < 3000:
        role, run = rng.choice(["user", "assistant", "user", "system"]), rng.choice([1, 1, 2, 90])
        turns += [(1, len(turns) + i, role, f"{len(turns) + i}" + rng.choice([".", ""]) if run < 90 else "Same.", 0, None, 0) for i in range(run)]
    frame = spark.createDataFrame(turns, SCHEMA)
    found = {block: conversations.audit(conversations.edits(frame, block=block)).collect() for block in (1 << 16, 64)}
    assert found[64] == found[1 << 16]
    made = found[64][0]["audit"]
    assert len(made.replace("I", "")) == len(turns)
    roles = "".join(r["role"][0] for r in sorted(conversations.repaired(conversations.edits(frame, block=64)).collect(), key=lambda r: (r["place"], r["part"])))
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_copies_and_empty_table(spark):
    copies = spark.createDataFrame([(1, 1, "user", "Hello.", 0, None, 0)] * 500, SCHEMA)
    (row,) = conversations.audit(conversations.edits(copies, block=16)).collect()
    assert (row["duplicate"], row["cost"], row["audit"]) == (499, 499 * 3 + 2, "K" + "D" * 499 + "I")
    assert conversations.audit(conversations.edits(spark.createDataFrame([], SCHEMA))).collect() == []
