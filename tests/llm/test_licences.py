from __future__ import annotations

import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skupulse.llm.licence_templates import FULL_TEXTS, NOTICES, TEMPLATES
from skupulse.llm.licences import Scanner, bigrams, find_licences
from tests.llm.rows import frame, odd_texts, prose


KNOWN = [bigrams(t) for texts in TEMPLATES.values() for t in texts]


def brute_force(text: str, threshold: float) -> set[tuple[int, int]]:
    """The outermost lines, paragraphs or whole text that reach the threshold."""
    line = r"[^\n]*\S[^\n]*"
    spans = {(0, len(text))} | {m.span() for p in (line, rf"{line}(?:\n{line})*") for m in re.finditer(p, text)}
    hits = set()
    for a, b in spans:
        found = bigrams(text[a:b])
        for template in KNOWN:
            if found and 2 * len(found & template) >= threshold * (len(found) + len(template)):
                hits.add((a, b))
    return {h for h in hits if not any(o != h and o[0] <= h[0] and h[1] <= o[1] for o in hits)}


def test_every_template_is_found_under_its_name():
    scanner = Scanner(TEMPLATES, 0.9)
    for name, texts in TEMPLATES.items():
        for text in texts:
            found = scanner.scan(f"{prose(1, 20)}\n\n{text.upper()}\n\n{prose(2, 2000)}")
            assert [f["licence"] for f in found] == [name]


def test_scan_agrees_with_brute_force():
    texts = [f"{prose(i, 30)}\n{t[:len(t) - 4 * (i % 5)]}\n{prose(i + 1, 8)}"
             for i, t in enumerate(t for texts in TEMPLATES.values() for t in texts)]
    scanner = Scanner(TEMPLATES, 0.8)
    for text in texts:
        found = {(f["start"], f["start"] + f["length"]) for f in scanner.scan(text)}
        whole = brute_force(text, 0.8)
        assert whole <= found
        for a, b in found - whole:  # statements within longer lines
            assert all(b <= start or end <= a for start, end in whole)
            assert scanner.best(bigrams(text[a:b]), scanner.templates)


def test_documents(spark):
    texts = [*odd_texts(), (500, "Released under the MIT License."), (500, "Released under the MIT License.")]
    found = find_licences(frame(spark, texts)).collect()
    assert len(found) == len(texts)
    assert sorted((r.doc_id, r.licences[0].licence) for r in found if r.licences) == [(500, "MIT")] * 2
    assert find_licences(frame(spark, [])).count() == 0


def told(text: str) -> list[str]:
    return [f["licence"] for f in Scanner(TEMPLATES, 0.9).scan(text)]


def test_notices_within_lines():
    text = "This library is released under the MIT License. Its fonts are licensed under CC BY 4.0, as are the icons."
    assert told(text) == ["MIT", "CC-BY-4.0"]
    assert told(f"{prose(1, 40)} {text} {prose(2, 40)}") == ["MIT", "CC-BY-4.0"]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_full_texts_and_headers_in_comment_blocks(mark):
    header = max(NOTICES["Apache-2.0"], key=len)
    for name, text in [("Apache-2.0", header), *FULL_TEXTS.items()]:
        lines = [mark + line for line in textwrap.wrap(text, 70) + ["", "Made-up code follows"]]
        assert told("\n".join([*lines, *prose(3, 90).split("\n")])) == [name]


def test_no_statement_is_left_between_others():
    notice = "released under the MIT License"
    text = " and ".join([notice] * 30) + " " + FULL_TEXTS["BSD-2-Clause"] + " " + FULL_TEXTS["BSD-3-Clause"]
    assert told(text) == ["MIT"] * 30 + ["BSD-2-Clause", "BSD-3-Clause"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abcdex"), max_size=30))
def test_every_matching_run_is_told_or_overlaps_one(words):
    scanner = Scanner({"one": ["a b c d e"], "two": ["c a b"]}, 0.8)
    text = " ".join(words)
    found = scanner.scan(text)
    free = [piece.split() for piece in re.split("#+", "".join(
        "#" if any(f["start"] <= i < f["start"] + f["length"] for f in found) else c for i, c in enumerate(text)))]
    for piece in free:
        for i in range(len(piece)):
            for j in range(i + 2, len(piece) + 1):
                assert not scanner.best(bigrams(" ".join(piece[i:j])), scanner.templates)
