"""The trie of conversations against a brute-force version over made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from skupulse.llm import prefix_trie as module
from skupulse.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, depth string, a int, whole int, subtree int"


def brute_force(rows, others=()) -> list[tuple]:
    said = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in said.items():
        told = tuple(t[2:] for t in sorted(turns))
        ends[told].append(conv)
        for depth in range(len(told) + 1):
            members[told[:depth]].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items())


def chats() -> list[tuple]:
    """Few different turns, so that many conversations begin alike; copies, a very
    long one and its copy with another end, ties, nulls and repeated rows."""
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "é", None, "x" * 3000]))
            for c in range(-3, 120) for t in range(rng.randint(1, 7))]
    rows += [(200 + c, t, "user", f"turn {t}") for c in range(20) for t in range(5)]
    rows += [(300 + c, t, "user", f"long {t} {c if t == 99 else ''}") for c in range(2) for t in range(100)]
    return rows + [(400, None, "user", "b"), (400, None, "user", "a"), (400, 0, None, None), (400, 0, None, None)]


@pytest.mark.parametrize("size", [module.SUBTREE_TURNS, 190])
def test_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(module, "SUBTREE_TURNS", size)
    rows, silent = chats(), [500, 501, 200]
    turns = spark.createDataFrame([(*r, *[None] * 4) for r in rows], COLUMNS).repartition(5)
    found = prefix_trie(turns, spark.createDataFrame([(c, "x") for c in silent], "conv_id long, turn string"))
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == brute_force(rows, silent)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0
