"""Products bought together, products with likely the same name, and silent
products, worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest

from skupulse.functions.tasks import shared_word_groups
from skupulse.operators import catalog, sales


def test_pairs_on_shared_invoices(spark):
    held = {"1": "AB", "2": "AB", "3": "AC", "4": "B", None: "AC"}
    lines = spark.createDataFrame([(i, s) for i, skus in held.items() for s in skus * 2],
                                  "order_id string, sku string")
    found = sales.bought_together(sales.basket_products(lines), one_in=2).collect()
    assert [tuple(r) for r in found] == [("A", "B", 2, 3, 3, 50.0, 8 / 9)]
    every = sales.bought_together(sales.basket_products(lines)).collect()
    assert {(r.sku_a, r.sku_b): r.baskets for r in every} == {("A", "B"): 2, ("A", "C"): 1}


DAY = dt.date(2010, 1, 1)
NAMES = [
    ("S1", "RED TIN  MUG", DAY, DAY),
    ("S2", "mug red\ttin tin", DAY + dt.timedelta(9), DAY + dt.timedelta(20)),
    ("S3", "RED TIN MUG LARGE", None, None),
    ("S4", "RED TIN MUG!", DAY, DAY),
    ("S5", " ", DAY, DAY),
    ("S6", None, DAY, DAY),
    ("S7", "RED", DAY, DAY),
]
CATALOG = "sku string, product_name string, first_seen_date date, last_seen_date date"


def test_similar_names(spark):
    found = catalog.likely_duplicate_skus(spark.createDataFrame(NAMES, CATALOG)).collect()
    assert sorted((r.sku_a, r.sku_b, r.similarity, r.gap_days) for r in found) == [
        ("S1", "S2", 1.0, 9), ("S1", "S3", 0.75, None), ("S2", "S3", 0.75, None)]


@pytest.mark.parametrize("threshold", [0.4, 0.55, 0.75, 1.0])
def test_similar_names_against_all_pairs(spark, threshold):
    words = [{w for bit, w in enumerate("abcdefgh") if n >> bit & 1} for n in range(1, 256, 3)]
    rows = [(f"{n:03d}", " ".join(sorted(w)), DAY, DAY) for n, w in enumerate(words)]
    expected = {(f"{a:03d}", f"{b:03d}") for a, b in combinations(range(len(words)), 2)
                if len(words[a] & words[b]) / len(words[a] | words[b]) >= threshold}
    found = catalog.likely_duplicate_skus(spark.createDataFrame(rows, CATALOG), threshold).collect()
    assert len(found) == len(expected)
    assert {(r.sku_a, r.sku_b) for r in found} == expected


def test_names_of_common_words_meet_few_others():
    """All names are of the same twelve words, so every word is in a third of them."""
    names = list(combinations("abcdefghijkl", 4))
    held = [set(shared_word_groups(list(n), 0.75)) for n in names]
    meetings = sum(len({g[3] for g in x if g[:3] == (4, 4, True)} & {g[3] for g in y if g[:3] == (4, 4, False)})
                   for x, y in combinations(held, 2))
    assert meetings == 0
