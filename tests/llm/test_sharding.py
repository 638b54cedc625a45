from __future__ import annotations

import zlib

from skupulse.llm import sharding
from skupulse.llm.sharding import assign_shards
from tests.llm.rows import frame, in_order, odd_texts, prose, rows


def check(spark, texts, shards):
    found = assign_shards(frame(spark, texts), shards).collect()
    sizes = [(d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in texts]
    assert in_order([(r.doc_id, r.size, r.text_crc32) for r in found]) == in_order(sizes)
    largest, mean = max(s for _, s, _ in sizes), sum(s for _, s, _ in sizes) / shards
    for shard in range(shards):
        own = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - mean) <= largest


def test_shards_are_even_and_gapless(spark):
    check(spark, [(i, prose(i, i % 50)) for i in range(700)], 24)
    check(spark, odd_texts(), 5)
    check(spark, odd_texts(), 1)


def test_full_ranges_are_subdivided(spark, monkeypatch):
    """Small cells, and one document that makes up a third of all rows."""
    monkeypatch.setattr(sharding, "CELL_ROWS", 7)
    check(spark, [(i, prose(i, 5)) for i in range(200)] + [(1, "same")] * 100, 6)


def test_no_rows(spark):
    assert rows(assign_shards(frame(spark, []), 24)) == []
