"""The stream's memory of ids is read and written by the block, not by the id."""

from __future__ import annotations

from souk.streaming.posting import BLOCK, Blocks, IdOwners, used_ids
from souk.tables import load


class CountedState:
    def __init__(self):
        self.values, self.reads, self.writes = {}, 0, 0

    def getValue(self, key):
        self.reads += 1
        return self.values.get(key)

    def updateValue(self, key, value):
        self.writes += 1
        self.values[key] = value


def test_ids_of_a_block_cost_one_read_and_one_write():
    state = CountedState()
    blocks = Blocks(state)
    for id in range(-BLOCK, BLOCK):
        blocks.put(id, id + 7)
    blocks.save()
    assert (state.reads, state.writes) == (2, 2)
    again = Blocks(state)
    block, place = again.find(-1)
    assert block[place] == 6
    again.save()
    assert (state.reads, state.writes) == (3, 2)


def test_ids_of_the_history_arrive_as_bits(spark, make_tables):
    ids = [-1, *range(BLOCK - 1), BLOCK + 63]
    folder = make_tables(market_orders=[(i, None, 1, 1, "Completed") for i in ids + ids[:9]])
    rows = [r.asDict(True) for r in used_ids(load(spark, folder)).collect()]
    assert {r["block"]: len(r["words"]) for r in rows} == {-1: 1, 0: BLOCK // 64, 1: 1}
    owners = IdOwners()
    owners.history = CountedState()
    for row in rows:
        owners.handleInitialState((row["kind"], row["part"]), row, None)
    blocks = {key[0]: int.from_bytes(value[0], "little") for key, value in owners.history.values.items()}
    assert blocks == {-1: 1 << BLOCK - 1, 0: (1 << BLOCK - 1) - 1, 1: 1 << 63}
