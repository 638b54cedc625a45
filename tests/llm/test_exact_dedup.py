from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from skupulse.llm import exact_dedup
from skupulse.llm.exact_dedup import chunk_ends, exact_duplicates
from tests.llm.rows import ASCII_LOWER, frame, in_order, odd_texts, prose, rows


def test_groups_equal_texts(spark):
    groups = defaultdict(list)
    for doc_id, text in odd_texts():
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        stays = ids.index(keep)
        expected += [(i, keep, len(ids), n == stays, digest) for n, i in enumerate(ids)]
    assert rows(exact_duplicates(frame(spark, odd_texts())).drop("text_key")) == in_order(expected)


def test_no_rows(spark):
    assert exact_duplicates(frame(spark, [])).count() == 0


def test_chunks_follow_content():
    text = prose(1, 40_000).encode()
    ends = chunk_ends(text)
    assert ends[-1] == len(text) and len(ends) > 10
    later = {e + 1000 for e in chunk_ends(text[1000:])}
    assert len(later & set(ends)) > len(ends) // 2


def test_colliding_names_stop_the_job(spark, monkeypatch):
    """With names cut down to the chunk's length, two texts of one length collide."""
    monkeypatch.setattr(exact_dedup, "NAME_BYTES", 0)
    with pytest.raises(ValueError, match="digest"):
        exact_duplicates(frame(spark, [(1, "abc"), (2, "abd")]))
