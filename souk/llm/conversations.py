"""Repair of the order of roles in conversations at the least cost.

A model is trained on conversations that open with at most one system turn and
then alternate between user and assistant. Turns that are blank or repeat an
earlier one have to go; beyond that, turns may be kept, given the role that is
due, deleted, or empty turns inserted, each at a price.

What can follow depends only on the last role, so a stretch of turns is summed up
by one small table: the least cost from each role before it to each role after
it. Tables of neighbouring stretches combine by adding costs and keeping the
least. A run of equal turns combines its table with itself, doubling each time.
Long conversations are cut into blocks that are summed up apart, then each block
is told where its path starts and ends, and unrolls its own edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from souk.functions.ranking import row_number_global
from souk.session import store

# Where a conversation stands: nothing said yet, or the last role.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# What an inserted or renamed turn leads to: the role that is due.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Edits that complete a conversation: it ends with an assistant, or is empty.
ENDING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
INSERT, RENAME, DELETE, CUT_SHORT = 2, 2, 3, 1
# Turns as numbers: one that has to go, or its role (system, user, assistant, other) and whether it is cut short.
TO_DELETE, ROLES = 0, "sua"
NEVER = float("inf")
WHITE = " \t\n\x0b\f\r"

# From each state to each state: (cost, place among the edits from the same state in alphabetical order).
Table = tuple[tuple[tuple[float, int], ...], ...]


@lru_cache(None)
def choices(turn: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done up to and with one turn: edits, their cost and the state after, in alphabetical order."""
    found, at = [], state
    for inserts in range(3):
        edits, cost = "I" * inserts, INSERT * inserts
        found.append((edits + "D", cost + DELETE, at))
        if turn != TO_DELETE:
            role, cut = divmod(turn - 1, 2)
            cost += CUT_SHORT * cut
            found.append((edits + "R", cost + RENAME, DUE[at]))
            if role == 0 and at == NOTHING:
                found.append((edits + "K", cost, SYSTEM))
            elif role < 3 and DUE[at] == role + SYSTEM:
                found.append((edits + "K", cost, DUE[at]))
        at = DUE[at]
    return sorted(found)


def _ordered(best: dict[int, tuple]) -> tuple[tuple[float, int], ...]:
    """A table row from the best (cost, edits or what sorts like them) per state after."""
    places = {state: n for n, state in enumerate(sorted(best, key=lambda s: best[s][1]))}
    return tuple((best[s][0], places[s]) if s in best else (NEVER, 0) for s in STATES)


@lru_cache(None)
def _single(turn: int) -> Table:
    return tuple(_ordered({end: min((c, e) for e, c, s in choices(turn, start) if s == end) for end in {s for *_, s in choices(turn, start)}})
                 for start in STATES)


@lru_cache(1 << 16)
def combined(first: Table, second: Table) -> Table:
    """The table of two stretches, one after the other; costs are relative to the least in it.

    Of equally cheap ways the one whose edits come first in the alphabet counts.
    No edits of a stretch begin with another's, so the first stretch decides.
    """
    rows = []
    for row in first:
        best = {}
        for (cost, place), then in zip(row, second):
            for end, (more, next_place) in enumerate(then):
                if cost + more < NEVER:
                    best[end] = min(best.get(end, (NEVER,)), (cost + more, (place, next_place)))
        rows.append(_ordered(best))
    least = min(cost for row in rows for cost, _ in row)
    return tuple(tuple((cost - least, place) for cost, place in row) for row in rows)


@lru_cache(None)
def _doubled(turn: int, times: int) -> Table:
    """The table of 2 ** ``times`` equal turns."""
    return combined(_doubled(turn, times - 1), _doubled(turn, times - 1)) if times else _single(turn)


def run_table(turn: int, length: int) -> Table:
    """The table of ``length`` equal turns."""
    parts = [_doubled(turn, n) for n in range(length.bit_length()) if length >> n & 1]
    table = parts[0]
    for part in parts[1:]:
        table = combined(table, part)
    return table


def route(tables: list[Table]) -> list[tuple[int, int]]:
    """The states before and after each stretch of a whole conversation on its cheapest way."""
    reached, back = {NOTHING: (0, 0)}, []
    for table in tables:
        best, origin = {}, {}
        for state, end in product(reached, STATES):
            (cost, place), (more, next_place) = reached[state], table[state][end]
            way = (cost + more, (place, next_place))
            if way[0] < NEVER and (end not in best or way < best[end]):
                best[end], origin[end] = way, state
        row = _ordered(best)
        reached = {end: row[end] for end in best}
        back.append(origin)
    state = min(reached, key=lambda s: (reached[s][0] + INSERT * len(ENDING[s]), reached[s][1]))
    ways = []
    for origin in reversed(back):
        ways.append((origin[state], state))
        state = origin[state]
    return ways[::-1]


@lru_cache(1 << 16)
def _before(table: Table, to_go: tuple[float, ...]) -> tuple[float, ...]:
    """Least cost to the goal from each state before a stretch, from those after it; relative to the least."""
    costs = [min(cost + rest for (cost, _), rest in zip(row, to_go)) for row in table]
    return tuple(c - min(costs) for c in costs)


@lru_cache(1 << 16)
def _choice(turn: int, state: int, to_go: tuple[float, ...]) -> tuple[str, int]:
    """The first edits in the alphabet that lie on a cheapest way, and the state after."""
    least = min(cost + to_go[end] for _, cost, end in choices(turn, state))
    return next((edits, end) for edits, cost, end in choices(turn, state) if cost + to_go[end] == least)


def unrolled(turns: list[int], start: int, end: int) -> tuple[list[str], list[int]]:
    """The cheapest edits of each turn on the way from ``start`` to ``end``, and the state before each turn."""
    runs = [(turn, len(list(same))) for turn, same in groupby(turns)]
    to_go = [tuple(0 if s == end else NEVER for s in STATES)]
    for turn, length in reversed(runs):
        to_go.append(_before(run_table(turn, length), to_go[-1]))
    edits, states, state = [], [], start
    for (turn, length), after in zip(runs, to_go[-2::-1]):
        steps = [after]
        for _ in range(length - 1):
            steps.append(_before(_single(turn), steps[-1]))
        while steps:
            states.append(state)
            made, state = _choice(turn, state, steps.pop())
            edits.append(made)
    return edits, states


def _table(turns: list[int]) -> Table:
    runs = [run_table(turn, len(list(same))) for turn, same in groupby(turns)]
    table = runs[0]
    for run in runs[1:]:
        table = combined(table, run)
    return table


def _stretches(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[dict[str, list]]:
    """Columns of each group of neighbouring rows that agree in ``keys``; a group may span batches."""
    held: dict[str, list] = {}
    for batch in batches:
        columns = batch.to_pydict()
        names = list(zip(*[columns[k] for k in keys]))
        start = 0
        while start < len(names):
            stop = start + 1
            while stop < len(names) and names[stop] == names[start]:
                stop += 1
            if held and tuple(held[k][0] for k in keys) == names[start]:
                for name in held:
                    held[name] += columns[name][start:stop]
            else:
                if held:
                    yield held
                held = {name: values[start:stop] for name, values in columns.items()}
            start = stop
    if held:
        yield held


def edits(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block: int = 1 << 16) -> DataFrame:
    """The cheapest repair of every conversation, as edits of its turns.

    Turns count in the order of ``turn`` (NULL first), then role, then text. Returns
    a row per turn: ``id``, ``turn``, ``role``, ``text``, ``place`` (rising in that
    order), ``fault``, ``edits`` and ``roles``. The fault is the first that holds of
    blank (only white space), duplicate (role and text stood before in the
    conversation) and truncated (no full stop, exclamation or question mark at the
    end), else NULL. The edits are I per empty turn inserted before, then K, R or D
    for keeping the turn, giving it the role that is due or deleting it, then I per
    empty turn that ends the conversation. ``roles`` has the initial of each edit's
    turn, and a dash for a deleted one.

    Of equally cheap repairs the one whose edits come first in the alphabet counts.
    A NULL text is blank. A NULL role, like any that starts with none of s, u and a,
    cannot stay. Turns with a NULL id form one conversation; an empty table gives no
    rows. Other columns are ignored. A conversation may hold any share of the turns;
    no task works out more than ``block`` of them at once.
    """
    spark = turns.sparkSession
    rows = turns.select(*[F.col(f"`{c}`").alias(a) for c, a in ((id, "id"), (turn, "turn"), (role, "role"), (text, "text"))])
    # Equal rows are told apart by where they were read, so that many copies spread over tasks too.
    numbered = row_number_global(rows.withColumn("copy", F.monotonically_increasing_id()),
                                 [F.col(c) for c in ("id", "turn", "role", "text", "copy")], "place").drop("copy")
    shown = F.rtrim("text", F.lit(WHITE))
    marked = numbered.select(
        "id", "place", "role", F.sha2("text", 256).alias("digest"), (F.coalesce(F.length(shown), F.lit(0)) == 0).alias("blank"),
        (~F.substring(shown, -1, 1).isin(".", "!", "?")).alias("cut"), F.position(F.substring("role", 1, 1), F.lit(ROLES)).alias("known"))
    first = marked.groupBy("id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut"), "truncated")
    known = F.when((F.length("role") > 0) & (F.col("known") > 0), F.col("known") - 1).otherwise(len(ROLES))
    edge = F.col("place") % block
    light = store(marked.join(first, "place", "left").withColumn("fault", fault).select(
        "id", "place", (F.col("place") - edge).alias("block"), "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), TO_DELETE).otherwise(1 + 2 * known + F.col("fault").isNotNull().cast("int")).alias("symbol")), "turns")

    kind, of_id = light.schema["id"].dataType.simpleString(), to_arrow_type(light.schema["id"].dataType)
    # Only conversations that reach over the edge of a block need to be told where its part starts and ends.
    over = light.where((edge == 0) | (edge == block - 1)).select(F.col("id").alias("over")).distinct()
    parts = light.join(over, F.col("id").eqNullSafe(F.col("over")), "left_semi")
    tables = _by_stretch(parts).mapInArrow(partial(_summed, of_id), f"id {kind}, block long, costs array<double>, places array<int>")
    ways = tables.repartition("id").sortWithinPartitions("id", "block").mapInArrow(
        partial(_routed, of_id), f"part_id {kind}, part long, start int, end int, last boolean")
    told = light.join(ways, F.col("id").eqNullSafe(F.col("part_id")) & (F.col("block") == F.col("part")), "left").drop("part_id", "part")
    made = _by_stretch(told).mapInArrow(_edited, "place long, fault string, edits string, roles string")
    return numbered.join(made, "place").select(
        F.col("id").alias(id), F.col("turn").alias(turn), F.col("role").alias(role), F.col("text").alias(text), "place", "fault", "edits", "roles")


def _by_stretch(rows: DataFrame) -> DataFrame:
    return rows.repartition("id", "block").sortWithinPartitions("place")


def _summed(of_id: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _stretches(batches, "id", "block"):
        cells = [cell for row in _table(part["symbol"]) for cell in row]
        yield pa.RecordBatch.from_pydict({
            "id": pa.array(part["id"][:1], of_id), "block": part["block"][:1], "costs": pa.array([[c for c, _ in cells]], pa.list_(pa.float64())),
            "places": pa.array([[p for _, p in cells]], pa.list_(pa.int32()))})


def _routed(of_id: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for parts in _stretches(batches, "id"):
        tables = [tuple(tuple(zip(c[i : i + 4], p[i : i + 4])) for i in range(0, 16, 4)) for c, p in zip(parts["costs"], parts["places"])]
        starts, ends = zip(*route(tables))
        yield pa.RecordBatch.from_pydict({
            "part_id": pa.array(parts["id"], of_id), "part": parts["block"], "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32()),
            "last": [False] * (len(tables) - 1) + [True]})


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_of_parts in _many(_stretches(batches, "id", "block")):
        places, faults, made, roles = [], [], [], []
        for part in batch_of_parts:
            start, end, last = part["start"][0], part["end"][0], part["last"][0]
            if start is None:
                (start, end), last = route([_table(part["symbol"])])[0], True
            some, before = unrolled(part["symbol"], start, end)
            if last:
                some[-1] += ENDING[end]
            places += part["place"]
            faults += part["fault"]
            made += some
            roles += map(_roles, some, part["symbol"], before)
        yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64()), "fault": pa.array(faults, pa.string()), "edits": pa.array(made, pa.string()),
                                          "roles": pa.array(roles, pa.string())})


@lru_cache(None)
def _roles(edits: str, turn: int, state: int) -> str:
    """The initial of the turn that each edit leaves."""
    found = ""
    for edit in edits:
        if edit == "D":
            found += "-"
            continue
        state = SYSTEM if edit == "K" and turn in (1, 2) else DUE[state]
        found += ROLES[state - 1]
    return found


def _many(parts: Iterator[dict[str, list]], rows: int = 10_000) -> Iterator[list[dict[str, list]]]:
    """Lists of parts that together hold about ``rows`` rows."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part["place"])
        if count >= rows:
            yield held
            held, count = [], 0
    if held:
        yield held


def _turns_made(role: Column, text: Column) -> Column:
    """The turns that a row of ``edits`` leaves, as an array of role and text."""
    def turn(n: Column) -> Column:
        edit, initial = F.substring("edits", n, F.lit(1)), F.substring("roles", n, F.lit(1))
        return F.struct(edit.alias("edit"), F.when(edit == "K", role).when(initial == "u", "user").otherwise("assistant").alias("role"),
                        F.when(edit == "I", "").otherwise(text).alias("text"))

    made = F.transform(F.sequence(F.lit(1), F.length("edits")), turn)
    return F.filter(made, lambda t: t["edit"] != "D")


def repaired(edited: DataFrame, id: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations from their ``edits``: ``id``, ``place``, ``part``, ``role`` and ``text`` per turn.

    Turns of a conversation stand in the order of ``place`` and ``part``.
    """
    return edited.select(F.col(id), "place", F.posexplode(_turns_made(F.col(role), F.col(text))).alias("part", "made")).select(
        id, "place", "part", F.col("made.role").alias(role), F.col("made.text").alias(text))


def audit(edited: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation, what was wrong and how its ``edits`` repair it.

    Returns ``id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose
    roles may not follow each other), ``cost``, ``audit`` (all edits in order) and
    ``repaired_sha256`` (of the repaired turns as role:text, one per line).

    The digest has to read a conversation in order, so one task does, a batch at a
    time; it holds the edits of one conversation and no texts.
    """
    lines = F.array_join(F.transform(_turns_made(F.col(role), F.col(text)), lambda t: F.concat(
        F.coalesce(t["role"], F.lit("")), F.lit(":"), F.coalesce(t["text"], F.lit("")))), "\n")
    rows = edited.select(F.col(id).alias("id"), "place", F.col(turn).cast("long").alias("turn"), F.substring(role, 1, 1).alias("initial"), "fault", "edits", lines.alias("lines"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.repartition("id").sortWithinPartitions("id", "place").mapInArrow(
        _audited, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    ).withColumnRenamed("id", id)


class _Audit:
    """What is known of one conversation so far."""

    def __init__(self, id):
        self.id, self.first, self.last, self.numbers = id, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.initial, self.edits, self.digest, self.begun = 0, 0, None, [], hashlib.sha256(), False

    def add(self, turn, initial, fault, edits, lines) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        if self.edits and (self.initial, initial) not in {("s", "u"), ("u", "a"), ("a", "u")}:
            self.illegal += 1
        self.initial = initial
        self.edits.append(edits)
        self.cost += INSERT * edits.count("I") + RENAME * edits.count("R") + DELETE * edits.count("D") + CUT_SHORT * (fault == "truncated" and "D" not in edits)
        if lines:
            self.digest.update((b"\n" if self.begun else b"") + lines.encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    current, kind = None, None
    for batch in batches:
        kind, done = batch.schema.field("id").type, []
        ids, _, *columns = [c.to_pylist() for c in batch.columns]
        for id, *values in zip(ids, *columns):
            if current is None or id != current.id:
                if current:
                    done.append(current.row())
                current = _Audit(id)
            current.add(*values)
        if done:
            yield _rows(done, names, kind)
    if current:
        yield _rows([current.row()], names, kind)


def _rows(rows: list[tuple], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
