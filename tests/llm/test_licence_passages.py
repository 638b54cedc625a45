"""Licence passages against a search of every run of lines. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skupulse.llm.licence_passages import PassageFinder, restated_licences, restated_licences_of_documents
from tests.conftest import data_dir
from tests.llm.rows import frame, odd_texts, prose


def pair_counts(text: str) -> Counter:
    return Counter(pairwise(w.lower() for w in re.findall(r"[^\W_]+", text)))


def every_run(text: str, licences: list[tuple[str, str]], threshold: Fraction) -> list[tuple]:
    """name, similarity, start and length by comparing every run of lines."""
    lines = [m for m in re.finditer(r"[^\n]+", text) if re.search(r"[^\W_]", m.group())]
    known = [(name, pair_counts(t)) for name, t in licences]
    matches = []
    for i in range(len(lines)):
        for j in range(i, len(lines)):
            words = list(re.finditer(r"[^\W_]+", text[lines[i].start():lines[j].end()]))
            start, length = lines[i].start() + words[0].start(), words[-1].end() - words[0].start()
            found = pair_counts(text[start:start + length])
            for name, pairs in known:
                shared, both = (found & pairs).total(), found.total() + pairs.total()
                if shared and Fraction(2 * shared, both) >= threshold:
                    matches.append((both - 3 * shared, -Fraction(2 * shared, both), start, length, name, i, j))
    taken = []
    for match in sorted(matches):
        if all(match[6] < t[5] or t[6] < match[5] for t in taken):
            taken.append(match)
    return sorted((t[2], t[3], t[4], float(-t[1])) for t in taken)


def told(finder: PassageFinder, text: str) -> list[tuple]:
    return [(f["start"], f["length"], f["name"], f["similarity"]) for f in finder.find(text)]


@settings(max_examples=400, deadline=None)
@given(st.text("abAB \n\n.", max_size=60), st.sampled_from([Fraction(9, 10), Fraction(3, 4), Fraction(1, 2)]))
def test_small_texts_against_every_run(letters, threshold):
    licences = [("one", "a b a b b"), ("two", "b a"), ("two", "a a b\nb a b a a"), ("none", "a"), ("also one", "a b a b b")]
    text = re.sub("(?<=[abAB])(?=[abAB])", " ", letters)
    assert told(PassageFinder(licences, float(threshold)), text) == every_run(text, licences, threshold)


def test_edited_licences_between_prose():
    licences = [(f"L{i // 2}", prose(i, 20 + 30 * (i % 4))) for i in range(8)]
    licences.append(("L0 again", licences[0][1] + " once more"))
    finder = PassageFinder(licences)
    for seed in range(12):
        parts = [prose(100 + seed, 15)]
        for k in range(3):
            words = licences[(seed + 3 * k) % 9][1].split()
            del words[seed % len(words)]
            parts += ["\n".join("# " + " ".join(words[a:a + 7]).upper() for a in range(0, len(words), 7)), "", prose(seed + k, 9)]
        text = "\r\n".join(parts)
        found = told(finder, text)
        assert found == every_run(text, licences, Fraction(9, 10))
        assert len(found) >= 2


def test_rows_without_words_and_tables_without_rows(spark):
    licences = frame(spark, [(1, "x")]).selectExpr("'L' name", "'Use it as you like, at no cost' text", "doc_id", "size")
    texts = [*odd_texts(), (500, "\n\n * USE IT as you like;\n *\n * at no cost.\n"), (500, None)]
    found = restated_licences(frame(spark, texts), licences).collect()
    assert len(found) == len(texts)
    assert [(r.doc_id, *map(tuple, r.licences)) for r in found if r.licences] == [(500, ("L", 1.0, 5, 36))]
    assert restated_licences(frame(spark, []), licences).count() == 0
    assert all(r.licences == [] for r in restated_licences(frame(spark, texts), licences.limit(0)).collect())


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_test_tables_against_every_run(spark, sf):
    folder = f"{data_dir()}/{sf}"
    licences = [(r.name, r.text) for r in spark.read.parquet(f"{folder}/licence_texts.parquet").collect() if r.name and r.text]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/licensed_documents.parquet").collect()}
    found = {r.doc_id: [(p.start, p.length, p.name, p.similarity) for p in r.licences]
             for r in restated_licences_of_documents(spark, folder).collect()}
    assert set(found) == set(texts)
    assert sum(map(bool, found.values())) > 50
    for doc_id, text in texts.items():
        if text.count("\n") < 25:
            assert found[doc_id] == every_run(text, licences, Fraction(9, 10)), doc_id
