"""Passages of whole lines that restate a given licence text.

A passage is compared with a licence text by the Dice coefficient of their pairs of
neighbouring words, repeats counted. It can only be similar enough if it has nearly as
many pairs as the text, which leaves few last lines for each first line, and if
enough pairs from there on occur in the text at all, which leaves few first lines.
"""

from __future__ import annotations

import heapq
import sys
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.llm.licences import WORD

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.9
# Every task holds all licence texts; a table beyond this is no list of licences.
MOST_CHARACTERS = 50_000_000
FOUND = "array<struct<name:string,similarity:double,start:int,length:int>>"
_FOUND = pa.list_(pa.struct([("name", pa.string()), ("similarity", pa.float64()),
                             ("start", pa.int32()), ("length", pa.int32())]))


def word_pairs(text: str) -> list[tuple[str, str]]:
    return list(pairwise(w.lower() for w in WORD.findall(text)))


class PassageFinder:
    """Finds passages like one of the (name, text) ``licences``."""

    def __init__(self, licences: list[tuple[str, str]], threshold: float = THRESHOLD):
        self.threshold = threshold
        # Least share of a text's pairs that a similar passage holds; also the least ratio of their sizes.
        self.ratio = threshold / (2 - threshold)
        self.licences = sorted({(name, frozenset(Counter(word_pairs(text)).items())) for name, text in licences},
                               key=lambda licence: (licence[0], len(licence[1])))
        self.sizes = [sum(n for _, n in pairs) for _, pairs in self.licences]
        # For each pair, the licences that hold it and how often.
        self.holders: dict[tuple[str, str], list[tuple[int, int]]] = {}
        for k, (_, pairs) in enumerate(self.licences):
            for pair, n in pairs:
                self.holders.setdefault(pair, []).append((k, n))

    def find(self, text: str) -> list[dict]:
        """The heaviest passage, then the heaviest that shares no line with those
        before, until none is left; in text order."""
        words = list(WORD.finditer(text))
        pairs = list(pairwise(w.group().lower() for w in words))
        shared = [0] * len(self.licences)
        for pair, n in Counter(pair for pair in pairs if pair in self.holders).items():
            for k, most in self.holders[pair]:
                shared[k] += min(n, most)
        likely = [(name, dict(counts)) for (name, counts), found, size in zip(self.licences, shared, self.sizes, strict=True)
                  if found and found >= self.ratio * size - 1e-6]
        if not likely:
            return []
        # Line k of those with words has the words from first[k] up to first[k + 1].
        breaks = np.array([i for i, c in enumerate(text) if c == "\n"], int)
        line = np.searchsorted(breaks, [w.start() for w in words])
        first = np.append(np.flatnonzero(np.diff(line, prepend=-1)), len(words))
        searches = [LicenceSearch(name, counts, pairs, first, self) for name, counts in likely]

        def heaviest(start: int, limit: int) -> tuple | None:
            """The best passage from line ``start`` that ends before line ``limit``."""
            found = [s.heaviest(start, limit) for s in searches if start in s.starts]
            return min((f for f in found if f), default=None)

        def spans(found: tuple) -> tuple[int, int, int, int]:
            _, _, start, end, _ = found
            at = words[first[start]].start()
            return start, end, at, words[first[end + 1] - 1].end() - at

        waiting = [f for start in set().union(*(s.starts for s in searches)) if (f := heaviest(start, len(first)))]
        heapq.heapify(waiting)
        taken: list[tuple] = []
        while waiting:
            found = heapq.heappop(waiting)
            start, end, at, length = spans(found)
            after = bisect_right(taken, start, key=lambda t: t[0])
            if after and taken[after - 1][1] >= start:
                continue
            if after < len(taken) and taken[after][0] <= end:
                if shorter := heaviest(start, taken[after][0]):
                    heapq.heappush(waiting, shorter)
                continue
            insort(taken, (start, end, {"name": found[4], "similarity": -found[1], "start": at, "length": length}),
                   key=lambda t: t[0])
        return [passage for *_, passage in taken]


class LicenceSearch:
    """Passages of one text that are like one licence text."""

    def __init__(self, name: str, counts: dict[tuple[str, str], int], pairs: list[tuple[str, str]],
                 first: np.ndarray, finder: PassageFinder):
        self.name, self.threshold, self.size = name, finder.threshold, sum(counts.values())
        self.least, self.most = int(self.size * finder.ratio), int(self.size / finder.ratio) + 1
        self.first, self.stops = first, first[1:] - 1
        # A pair counts in a passage unless the passage held it often enough before:
        # reached[p] is the last place that the passage must begin after for that.
        self.reached = np.full(len(pairs), len(pairs))
        places: dict[tuple[str, str], list[int]] = {}
        for p, pair in enumerate(pairs):
            if n := counts.get(pair):
                seen = places.setdefault(pair, [])
                self.reached[p] = seen[-n] if len(seen) >= n else -1
                seen.append(p)
        occurs = np.append(0, np.cumsum(self.reached < len(pairs)))
        begins = first[:-1]
        ahead = occurs[np.minimum(begins + self.most, len(pairs))] - occurs[np.minimum(begins, len(pairs))]
        self.starts = set(np.flatnonzero(ahead >= self.size * finder.ratio - 1e-6).tolist())

    def heaviest(self, start: int, limit: int) -> tuple[int, float, int, int, str] | None:
        """Minus weight, minus similarity, first line, last line and name of the best
        passage from line ``start`` that ends before line ``limit``; the least is best."""
        begin = self.first[start]
        a, b = np.searchsorted(self.stops, [begin + max(self.least, 1), begin + self.most + 1])
        a, b = max(a, start), min(b, limit, len(self.stops))
        if a >= b:
            return None
        sizes = self.stops[a:b] - begin
        shared = np.cumsum(self.reached[begin:begin + sizes[-1]] < begin)[sizes - 1]
        both = sizes + self.size
        similarity, weight = 2 * shared / both, 3 * shared - both
        similar = np.flatnonzero(similarity >= self.threshold)
        if not len(similar):
            return None
        best = min(similar.tolist(), key=lambda k: (-weight[k], -similarity[k], k))
        return -int(weight[best]), -float(similarity[best]), start, int(a) + best, self.name


def restated_licences(docs: DataFrame, licences: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and licences, an array of name,
    similarity, start and length (characters) of the passages like a text of ``licences``
    (name, text), in text order.

    Case, blank lines and punctuation change nothing. Null, empty and wordless texts
    have no licences; licence texts without two words are never found. A passage's
    weight is three times the pairs it shares less the pairs of both: heavier ones go
    first, then more similar, earlier and shorter ones. An empty table gives none.
    """
    texts = licences.where("name is not null and text is not null").select("name", "text").distinct()
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MOST_CHARACTERS:
        raise ValueError(f"licence texts have {size} characters, over {MOST_CHARACTERS}")
    finder = PassageFinder([tuple(r) for r in texts.collect()], threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [finder.find(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _FOUND)], ["doc_id", "licences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licences {FOUND}")


def restated_licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``licensed_documents`` with the ``licence_texts`` that it restates."""
    return restated_licences(spark.read.parquet(f"{folder}/licensed_documents.parquet"),
                             spark.read.parquet(f"{folder}/licence_texts.parquet"))
