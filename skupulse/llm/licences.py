"""Licence statements in documents, by Dice coefficient over word bigrams.

Any run of words may state a licence: a notice within a sentence, a header in a
comment block or a full text between others. It matches a template if twice
the bigrams they share are at least 90% of the bigrams both have. So it
holds at least 82% of the template's bigrams, and a document without these
is passed over. In others, the best runs are looked for, then what is left
between them is searched again until no run matches.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from skupulse.llm.licence_templates import TEMPLATES
from skupulse.llm.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.9
WORD = re.compile(r"[^\W_]+")
FOUND = "array<struct<licence:string,similarity:double,start:int,length:int>>"
_FOUND = pa.list_(pa.struct([("licence", pa.string()), ("similarity", pa.float64()),
                             ("start", pa.int32()), ("length", pa.int32())]))


def lowered(text: str) -> str:
    """The text in lower case, each character at its place."""
    return text.replace("\u0130", "i").lower()


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words of the normalised text: lower case, letters and digits only."""
    return frozenset(pairwise(WORD.findall(lowered(text))))


class Scanner:
    """Compares runs of words with templates at one threshold."""

    def __init__(self, templates: dict[str, list[str]], threshold: float):
        self.threshold = threshold
        self.templates = sorted(((len(b), name, b) for name, texts in templates.items()
                                 for b in map(bigrams, texts) if b), key=lambda t: t[:2])
        self.known = frozenset().union(*(b for *_, b in self.templates))
        self.ratio = threshold / (2 - threshold)

    def likely(self, pairs: Iterator[tuple[str, str]]) -> list[tuple[int, str, frozenset]]:
        """Templates of which a text with these bigrams may hold a statement."""
        seen = self.known.intersection(pairs)
        return [t for t in self.templates if len(seen) >= self.ratio * t[0] - 1e-9
                and len(seen & t[2]) >= self.ratio * t[0] - 1e-9]

    def best(self, found: set[tuple[str, str]], templates: list) -> tuple[str, float] | None:
        """The most similar licence and its similarity, if it reaches the threshold."""
        best = None
        for length, name, template in templates:
            similarity = 2 * len(found & template) / (len(found) + length)
            if similarity >= self.threshold and (best is None or similarity > best[1]):
                best = name, similarity
        return best

    def runs(self, pairs: list[tuple[str, str]]) -> Iterator[tuple[int, float, int, int, str]]:
        """Shared bigrams, similarity, first and last bigram and licence of
        matching runs, the best one of all among them.

        The shortest of the best runs neither begins with a bigram that it
        holds again, nor follows a shared one that it lacks. That leaves few
        places to begin at and bounds how far each run may reach.
        """
        templates = self.likely(pairs)
        if not templates:
            return
        numbers: dict[tuple[str, str], int] = {}
        code = np.array([numbers.setdefault(p, len(numbers)) for p in pairs])
        order = np.argsort(code, kind="stable")
        same = code[order[1:]] == code[order[:-1]]
        before, after = np.full(len(code), -1), np.full(len(code), len(code))
        before[order[1:][same]] = order[:-1][same]
        after[order[:-1][same]] = order[1:][same]
        for length, name, template in templates:
            shared = np.array([p in template for p in numbers])[code]
            begins = shared.copy()
            begins[1:] &= ~shared[:-1] | (after[:-1] < after[1:])
            for start in np.flatnonzero(begins).tolist():
                reach, limit = 2 * length, int(after[start])
                while True:
                    end = min(limit, start + reach)
                    new = before[start:end] < start
                    size = np.cumsum(new)
                    if end == limit or size[-1] > length / self.ratio:
                        break
                    reach *= 2
                common = np.cumsum(new & shared[start:end])
                similarity = 2 * common / (size + length)
                last = int(np.argmax(similarity))
                if similarity[last] >= self.threshold:
                    yield int(common[last]), float(similarity[last]), start, start + last, name

    def units(self, text: str) -> Iterator[tuple[int, int]]:
        """Start and end of the lines, paragraphs and whole of a text, each span once."""
        spans, at, opened = {(0, len(text))}, 0, None
        for line in text.split("\n"):
            end = at + len(line)
            if line.strip():
                spans.add((at, end))
                opened = at if opened is None else opened
                closed = end
            elif opened is not None:
                spans.add((opened, closed))
                opened = None
            at = end + 1
        if opened is not None:
            spans.add((opened, closed))
        return iter(sorted(spans, key=lambda s: (s[0], -s[1])))

    def scan(self, text: str) -> list[dict]:
        """Matching runs in order. Runs that share most with a template go
        first, and none overlap. A run is told as the largest line, paragraph or
        text around it that matches too and holds no other run."""
        if not self.likely(pairwise(WORD.findall(lowered(text)))):
            return []
        words = list(WORD.finditer(lowered(text)))
        pairs = list(pairwise(w.group() for w in words))
        found, todo = [], [(0, len(pairs))]
        while todo:
            a, b = todo.pop()
            taken: list[tuple[int, int, str, float]] = []
            for _, similarity, first, last, name in sorted(
                    self.runs(pairs[a:b]), key=lambda r: (-r[0], -r[1])):
                at = bisect_left(taken, (a + first,))
                if (at == 0 or taken[at - 1][1] < a + first - 1) and (
                        at == len(taken) or taken[at][0] > a + last + 1):
                    taken.insert(at, (a + first, a + last, name, similarity))
            if taken:
                found += taken
                edges = [a, *(e for first, last, *_ in taken for e in (first - 1, last + 2)), b]
                todo += [(x, y) for x, y in zip(edges[::2], edges[1::2], strict=True) if x < y]
        found = [(words[first].start(), words[last + 1].end(), name, similarity)
                 for first, last, name, similarity in sorted(found)]
        return self._widened(text, words, pairs, found) if found else []

    def _widened(self, text: str, words: list[re.Match], pairs: list, found: list[tuple]) -> list[dict]:
        starts, ends = [f[0] for f in found], [f[1] for f in found]
        at, stop = [w.start() for w in words], [w.end() for w in words]
        templates, wide = self.likely(pairs), set()
        for start, end in self.units(text):
            own = bisect_left(starts, start)
            if own in wide or bisect_right(ends, end) != own + 1 or (
                    own and ends[own - 1] > start) or (own + 1 < len(found) and starts[own + 1] < end):
                continue
            inside = set(pairs[bisect_left(at, start):bisect_right(stop, end) - 1])
            if best := self.best(inside, templates):
                found[own] = (start, end, *best)
                wide.add(own)
        return [{"licence": name, "similarity": similarity, "start": start, "length": end - start}
                for start, end, name, similarity in found]


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id and licences, an array of licence,
    similarity, start and length (characters) in text order.

    Null and empty texts have none. Of equally similar licences the one
    with the shorter template is told, then the first by name. Repeated rows
    each get a result; extra columns are ignored.
    """
    scanner = Scanner(templates, threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.scan(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, _FOUND)], ["doc_id", "licences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licences {FOUND}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence statements in it."""
    return find_licences(documents(spark, folder))
