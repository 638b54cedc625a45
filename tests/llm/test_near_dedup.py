from __future__ import annotations

import random
import re

import numpy as np
import pytest

from skupulse.llm import near_dedup
from skupulse.llm.near_dedup import group_sets, near_duplicates, registers
from tests.llm.rows import ASCII_LOWER, frame, in_order, odd_texts, prose, rows


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return frozenset(zip(words, words[1:], strict=False)) if len(words) > 1 else frozenset(map(tuple, [words][:len(words)]))


def brute_force(texts) -> list[tuple]:
    """doc_id, set size and smallest doc_id reachable, by comparing all pairs."""
    sets = [shingles(t) for _, t in texts]
    root = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(root[i], root[j])
            changed |= root[i] != root[j]
            root[i] = root[j] = low
    least = {}
    for (doc_id, _), r in zip(texts, root, strict=True):
        known = least.get(r, doc_id)
        least[r] = None if doc_id is None or known is None else min(doc_id, known)
    return in_order([(d, len(s), least[r]) for (d, _), s, r in zip(texts, sets, root, strict=True)])


def variants(n: int) -> list[tuple[int, str]]:
    """Copies of one text, each with its own share of words changed."""
    rng, words = random.Random(5), prose(9, 150).split()
    return [(1000 + i, " ".join(w if rng.random() > (i % 9) / 50 else f"new{rng.random()}" for w in words))
            for i in range(n)]


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 20])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = odd_texts() + variants(90)
    found = near_duplicates(frame(spark, texts))
    assert rows(found.select("doc_id", "n_shingles", "component_id")) == brute_force(texts)
    kept = found.where("kept and doc_id is not null")
    assert kept.where("doc_id != component_id").count() == 0
    groups = found.where("n_shingles > 0 and doc_id is not null").select("component_id").distinct().count()
    assert kept.where("n_shingles > 0").select("component_id").distinct().count() == groups


def test_unrelated_texts_do_not_hide_near_copies(spark, monkeypatch):
    """Bands of one register are as crowded here as wide ones in a huge corpus."""
    monkeypatch.setattr(near_dedup, "BAND_WIDTHS", (1, 2, 3, 6))
    texts = []
    for i in range(0, 8000, 2):
        words = [f"{i}w{k}" for k in range(60)]
        texts.append((i, " ".join(words)))
        if i < 200:
            texts.append((i + 1, " ".join("changed" if k in (10, 30, 50) else w for k, w in enumerate(words))))
    found = near_duplicates(frame(spark, texts)).where("doc_id % 2 = 1")
    assert found.where("component_id = doc_id - 1").count() == found.count() == 100


def test_unrelated_short_texts_cost_in_proportion(spark, monkeypatch):
    """Texts of 2 to 20 words from one small vocabulary, and near copies of some."""
    sent, blocks = [], near_dedup._blocks

    def counted(members):
        found = blocks(members)
        sent.append(found.count())
        return found

    monkeypatch.setattr(near_dedup, "_blocks", counted)
    rng = random.Random(11)
    for n in (1500, 6000):
        texts = [(2 * i, " ".join(str(rng.randrange(900)) for _ in range(2 + i % 19))) for i in range(n)]
        texts += [(i + 1, t + " more") for i, t in texts[:1000] if t.count(" ") > 8]
        found = near_duplicates(frame(spark, texts)).where("doc_id % 2 = 1")
        assert found.where("component_id = doc_id - 1").count() == found.count() > 0
        copies = 2 * found.count()
        assert sent.pop() - copies < n / 20


def test_no_rows(spark):
    assert near_duplicates(frame(spark, [])).count() == 0


def test_registers_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (60, 600, 6000):
        found = []
        for _ in range(40):
            both = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            a, b = np.unique(both[:int(size * 0.9)]), np.unique(both[int(size * 0.1):])
            agree = np.mean([x == y for x, y in zip(registers(a)[0], registers(b)[0], strict=True)])
            found.append((agree - near_dedup.CHANCE) / (1 - near_dedup.CHANCE))
        assert abs(np.mean(found) - 0.8) < 0.05


def test_group_sets_follows_chains():
    """Each set is linked with the next one only."""
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 20, 2)] + [np.arange(90, 99, dtype=np.uint64)]
    assert group_sets(sets, 80).tolist() == [0] * 10 + [10]
