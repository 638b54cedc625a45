"""Suffix sorting by induction, in batches that may lie on disk.

A suffix is of type S if it is smaller than the next one and L if it is
larger. Once the leftmost S suffixes of each stretch are in order, all others
follow: a sweep over the sorted suffixes in rising order puts each L suffix
behind its successor's place, and a falling sweep does the same for S
suffixes. The sweeps take their suffixes from one queue for each first
byte, and leave what is sorted in further queues. A queue is a list of arrays
and moves to a temporary file where the queues grow beyond a bound. So memory
holds the text, the types and leftmost S suffixes, and one batch.
"""

from __future__ import annotations

import sys
import tempfile

import numpy as np
from pyspark import cloudpickle

from skupulse.llm.flat_text import equal_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUEUE_BYTES = 128 << 20
BATCH = 1 << 20


class Queues:
    """First-in, first-out queues of positions, one for each byte value."""

    def __init__(self, limit: int = QUEUE_BYTES):
        self.limit, self.held, self.file = limit, 0, None
        self.parts: list[list] = [[] for _ in range(256)]

    def put(self, value: int, positions: np.ndarray) -> None:
        if self.held + positions.nbytes > self.limit:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
            at = self.file.seek(0, 2)
            self.file.write(positions.tobytes())
            self.parts[value].append((at, len(positions)))
        else:
            self.held += positions.nbytes
            self.parts[value].append(positions)

    def put_all(self, values: np.ndarray, positions: np.ndarray) -> None:
        """Each position to the queue of its value, in order."""
        order = np.argsort(values, kind="stable")
        values, positions = values[order], positions[order]
        for a, b in equal_runs(values):
            self.put(int(values[a]), positions[a:b])

    def _load(self, part) -> np.ndarray:
        if isinstance(part, tuple):
            self.file.seek(part[0])
            return np.frombuffer(self.file.read(4 * part[1]), np.int32)
        self.held -= part.nbytes
        return part

    def take(self, value: int):
        """What a queue holds, in batches, also what is put while they are taken."""
        while parts := self.parts[value]:
            self.parts[value], batch, size = [], [], 0
            for part in parts:
                batch.append(self._load(part))
                size += len(batch[-1])
                if size >= BATCH:
                    yield np.concatenate(batch)
                    batch, size = [], 0
            if batch:
                yield np.concatenate(batch)

    def take_back(self, value: int):
        """What a queue holds, from last to first, in batches as they were put."""
        while self.parts[value]:
            yield self._load(self.parts[value].pop())[::-1]

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


def _is_small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S; the last one is L."""
    differs = np.flatnonzero(text[:-1] != text[1:])
    small = np.zeros(len(text), bool)
    ends = np.r_[differs, len(text) - 1]
    rises = np.r_[text[differs] < text[differs + 1], False]
    small[:] = np.repeat(rises, np.diff(np.r_[-1, ends]))
    return small


def _names(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the stretches from each start to the next one, both included."""
    lengths = np.diff(np.r_[starts, len(text) - 1]) + 1
    padded = np.r_[text, np.zeros(16, np.uint8)].astype(np.uint64)
    eight = padded[:-1] << np.uint64(8) | padded[1:]
    eight = eight[:-2] << np.uint64(16) | eight[2:]
    eight = eight[:-4] << np.uint64(32) | eight[4:]
    rank = np.zeros(len(starts), np.int64)
    todo, at = np.arange(len(starts)), 0
    while len(todo):
        left = np.clip(lengths[todo] - at, 1, 8)
        # Of two stretches of which one begins the other, the shorter is the
        # larger: it ends in an S suffix, where the longer one falls.
        rest = np.where(left < 8, np.uint64((1 << 64) - 1) >> (left * 8 % 64).astype(np.uint64), np.uint64(0))
        rest[todo == len(starts) - 1] = 0  # the end of the text is smaller than any byte
        key = eight[starts[todo] + at] | rest
        order = np.lexsort((-left, key, rank[todo]))
        k, r, l = key[order], rank[todo][order], left[order]
        new = np.r_[True, (k[1:] != k[:-1]) | (r[1:] != r[:-1]) | (l[1:] != l[:-1])]
        place = np.empty(len(todo), np.int64)
        place[order] = np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))
        first = np.minimum.reduceat(place[order], np.flatnonzero(np.r_[True, r[1:] != r[:-1]]))
        group = np.cumsum(np.r_[True, r[1:] != r[:-1]]) - 1
        rank[todo[order]] = r + place[order] - first[group]
        at += 8
        todo = todo[lengths[todo] > at]
    return rank


def _sort_starts(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names``, by their first ``depth`` names at least."""
    _, rank = np.unique(names, return_inverse=True)
    reach, kinds = 1, 0
    while reach < depth and (most := int(rank.max()) + 1) < len(rank) and (most > kinds or reach < depth):
        kinds = most
        after = np.r_[rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)]
        _, rank = np.unique(rank * (most + 1) + after, return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


def sorted_suffixes(text: np.ndarray, depth: int, limit: int = QUEUE_BYTES):
    """Positions of all suffixes of a byte array in order, in batches. Order
    is certain for suffixes that differ within ``depth`` bytes. Each of the
    five sets of queues holds up to ``limit`` bytes in memory."""
    small = _is_small(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    seeds, large, rising, falling, done = (Queues(limit) for _ in range(5))
    if len(leftmost):
        ranked = leftmost[_sort_starts(_names(text, leftmost), depth // 2 + 1)].astype(np.int32)
        seeds.put_all(text[ranked], ranked)
    last = np.array([len(text) - 1], np.int32)
    large.put_all(text[last], last)

    def before(batch: np.ndarray, type_small: bool) -> tuple[np.ndarray, np.ndarray]:
        found = batch[batch > 0] - np.int32(1)
        found = found[small[found] == type_small]
        return text[found], found

    for value in range(256):
        for batch in large.take(value):
            rising.put(value, batch)
            large.put_all(*before(batch, False))
        for batch in seeds.take(value):
            large.put_all(*before(batch, False))
    for value in range(255, -1, -1):
        for batch in falling.take(value):
            done.put(value, batch)
            falling.put_all(*before(batch, True))
        for batch in rising.take_back(value):
            falling.put_all(*before(batch, True))
            done.put(value, batch)
    for queues in (seeds, large, rising, falling):
        queues.close()
    for value in range(256):
        yield from done.take_back(value)
    done.close()
