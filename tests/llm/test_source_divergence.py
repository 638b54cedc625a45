"""Divergence of sources against a brute-force version over made-up documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from skupulse.llm import source_divergence as module
from skupulse.llm.source_divergence import source_divergence
from tests.llm.rows import ASCII_LOWER, odd_texts

UNIT = 1_000_000_000
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs, least, top) -> list[tuple]:
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [t.translate(ASCII_LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    found = []
    for lang, documents in holding.items():
        kept = [t for t, n in documents.items() if n >= least]

        def shares(n: Counter) -> dict:
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + UNIT * (n[t] + 1) // total for t in kept}

        groups = {source: n for (of, source), n in counts.items() if of == lang}
        p = {source: shares(n) for source, n in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for source, own in p.items():
            pairs = [(sum((own[t] - other[t]) ** 2 // other[t] for t in kept), name)
                     for name, other in p.items() if name != source]
            terms = [((own[t] - q[t]) ** 2 // q[t], t) for t in kept if groups[source][t] and own[t] > q[t]]
            for part, ranked in (("pair", pairs), ("term", terms)):
                ranked.sort(key=lambda r: (-r[0], r[1].encode()))
                found += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)
                          if part == "pair" or i < top]
    return sorted(found)


def documents():
    langs, sources = ["en", "de", None, ""], ["a", "b", "c", None, "é", "d", "src"]
    docs = [(langs[i % 3 % 4], sources[i * i % 7], text) for i, (_, text) in enumerate(odd_texts())]
    docs += [("xx", "only", "one two"), ("yy", "a", "rare"), ("yy", "b", None), ("en", "wordless", " 1 2 "),
             ("en", "a", "the " * 5000 + "İÉ É"), ("en", "b", "É É the"), ("en", "c", "É the")]
    return docs


@pytest.mark.parametrize("tile, cells", [(module.TILE, module.BLOCK_CELLS), (2, 300)])
def test_matches_brute_force(spark, monkeypatch, tile, cells):
    monkeypatch.setattr(module, "TILE", tile)
    monkeypatch.setattr(module, "BLOCK_CELLS", cells)
    docs = documents()
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, source string, text string, term int, n int")
    found = source_divergence(table.repartition(5), least_documents=2, top_terms=20)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, 2, 20)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
