from __future__ import annotations

import hashlib
import re

import pytest

from skupulse.llm import decontaminate
from skupulse.llm.decontaminate import benchmark_hits
from tests.llm.rows import ASCII_LOWER, frame, in_order, odd_texts, prose, rows


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def items():
    """Made-up benchmark items: passages of the test documents and others."""
    texts = dict(odd_texts())
    return [(1, prose(3, 60)), (2, " ".join(texts[2].split()[20:50])), (3, "one two"), (4, "one"), (5, None),
            (6, ""), (7, "..."), (8, prose(99, 40)), (10, prose(3, 60).upper()), (None, "漢字 かな 漢字"),
            (11, "ab" * 1000), (12, " ".join(texts[1].split()[:13])), (12, "it is one")]


def expected(texts):
    windows = {}
    for item, text in items():
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).update([str(item)] if item is not None else [])
    sizes, out = {len(w) for w in windows}, []
    for doc_id, text in texts:
        w, found = words(text), set()
        hit = [False] * len(w)
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (window := tuple(w[i:i + size])) in windows:
                    hit[i:i + size] = [True] * size
                    found |= windows[window]
        n = sum(hit)
        out.append((doc_id, len(w), n, len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                    n > 0 and 20 * n >= len(w)))
    return in_order(out)


@pytest.mark.parametrize("broadcast_rows", [decontaminate.BROADCAST_ROWS, 0])
def test_hits_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", broadcast_rows)
    found = benchmark_hits(frame(spark, odd_texts()), frame(spark, items(), "item_id long, text string, words long"))
    assert rows(found.select("row.doc_id", *found.columns[1:])) == expected(odd_texts())


def test_no_rows(spark):
    some, none = frame(spark, odd_texts()[:3]), frame(spark, [], "item_id long, text string")
    assert benchmark_hits(frame(spark, []), frame(spark, items(), "item_id long, text string")).count() == 0
    assert {r.contaminated for r in benchmark_hits(some, none).collect()} == {False}
