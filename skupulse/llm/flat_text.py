"""Many texts as one flat byte array, hashed by prefix sums.

With ``sums`` the running total of code(byte) x base^position, the hash of
any stretch is a difference of two totals times an inverse power: words
and windows of any length cost the same. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
SPACES = (9, 10, 11, 12, 13, 32)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _codes(fold_case: bool) -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


CODES, FOLDED = _codes(False), _codes(True)
def equal_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch of equal neighbours."""
    if not len(values):
        return []
    cuts = np.r_[0, np.flatnonzero(values[1:] != values[:-1]) + 1, len(values)].tolist()
    return list(zip(cuts[:-1], cuts[1:], strict=True))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1); kept per process, grown by doubling."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = max(CHUNK_BYTES * 2, 1 << (n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        held = _powers[base] = np.multiply.accumulate(factors)
    return held[:n]


class Hasher:
    """Hashes of stretches of one array of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(BASE, len(codes)), out=self.sums[1:])
        self.inverse = powers(pow(BASE, -1, 1 << 64), len(codes) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def flat_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of about 2 MB of whole texts: number of the first text, bytes,
    and offsets (one more than texts). Null counts as empty."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (stretches without ASCII white space; none
    crosses a text), and the offsets of the texts in that list of words."""
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    begins = word[1:] & ~word[:-1]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    both = cuts[word[cuts + 1] & word[cuts]]
    begins[both] = True
    starts = np.flatnonzero(begins[:-1])
    closes = word[:-1] & ~word[1:]
    closes[both] = True
    return starts, np.flatnonzero(closes), np.searchsorted(starts, offsets)
