"""Two-stage suffix sorting of byte strings, as far as fixed-length repeats need it.

A suffix is either smaller than its successor (the suffix one byte on) or
larger. Only the smaller ones are sorted directly. The larger ones follow from
them: scanning the buckets of first bytes in order, each suffix hands its
predecessor, if that is a larger one, the next place in the predecessor's own
bucket. Repeats then stand side by side and share a long common prefix.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Per position whether its suffix is smaller than the next one."""
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    # Within a run of one byte the order is that at the end of the run.
    place = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    return step[np.minimum.accumulate(place[::-1])[::-1]] > 0


def sorted_suffixes(text: bytes, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Positions where ``wanted`` holds, sorted by the ``depth`` bytes from there.

    The text must end in a byte that is followed by a larger one.
    """
    data = np.frombuffer(text, np.uint8)
    smaller = _smaller_than_next(data)
    # A larger suffix is placed by its successor, so successors are taken along up to the next smaller one.
    ends = np.flatnonzero(smaller)
    needed = np.zeros(len(data) + 1, np.int32)
    starts = np.flatnonzero(wanted)
    np.add.at(needed, starts, 1)
    np.add.at(needed, ends[np.searchsorted(ends, starts)] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0

    direct = np.flatnonzero(needed & smaller)
    direct = direct[np.argsort(data[direct], kind="stable")]
    edges = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = waiting[byte]
        last = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        placed = [last]
        while len(last):  # predecessors with the same first byte stand in this bucket too
            before = last[last > 0] - 1
            last = before[(data[before] == byte) & needed[before] & ~smaller[before]]
            placed.append(last)
        own = sorted(direct[edges[byte] : edges[byte + 1]].tolist(), key=lambda i: text[i : i + depth])
        full = np.concatenate([*placed, np.array(own, np.int64)])
        if not len(full):
            continue
        order.append(full)
        before = full[full > 0] - 1
        before = before[(data[before] > byte) & needed[before] & ~smaller[before]]
        first = data[before]
        by_bucket = np.argsort(first, kind="stable")
        bytes_, cuts = np.unique(first[by_bucket], return_index=True)
        for b, part in zip(bytes_.tolist(), np.split(before[by_bucket], cuts[1:])):
            waiting[b].append(part)
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    return order[wanted[order]]


def _common(data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
    """Whether the common prefix of two suffixes reaches ``depth``, compared eight bytes at a time."""
    words = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    same = np.arange(len(left))
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        a, b = (np.ascontiguousarray(words[side[same] + offset]).view("<u8")[:, 0] for side in (left, right))
        same = same[a == b]
    result = np.zeros(len(left), bool)
    result[same] = True
    return result


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text and start, whether the ``length`` bytes from there also start anywhere else in the texts.

    ``length`` is 8 at least; a text shorter than that has no starts.
    """
    text = b"".join(texts) + b"\0\xff" + bytes(length)
    edges = np.cumsum([0, *map(len, texts)])
    wanted = np.zeros(len(text), bool)
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        wanted[start : max(start, end - length + 1)] = True
    order = sorted_suffixes(text, wanted, length)
    same = _common(np.frombuffer(text, np.uint8), order[:-1], order[1:], length)
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [repeated[s : max(s, e - length + 1)] for s, e in zip(edges[:-1].tolist(), edges[1:].tolist())]
