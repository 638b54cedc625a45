"""Approximate reports against exact answers from DuckDB, within the
error each one promises, and the heavy-hitter summary against a brute
force count on input with one very hot value."""

from __future__ import annotations

import random

import pytest

from skupulse.operators.approx import heavy_hitters
from skupulse.plans import jobs
from skupulse.reference_sql import reference_sql
from tests.compare import duckdb_for
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    con = duckdb_for(folder)
    con.execute(f"CREATE VIEW tx AS {reference_sql('clean_transactions')}")
    return con


def within(estimate: float, exact: int, rel: float) -> bool:
    return abs(estimate - exact) <= rel * exact


def test_distinct_entities(spark, folder, con):
    row = jobs.approx_distinct_entities(spark, folder).first()
    skus, customers = con.execute(
        "SELECT count(DISTINCT sku), count(DISTINCT customer_id) FROM tx").fetchone()
    assert within(row.total_skus, skus, 0.05)
    assert within(row.total_customers, customers, 0.05)


def test_monthly_distinct(spark, folder, con):
    got = jobs.approx_monthly_distinct(spark, folder).collect()
    exact = con.execute("""
        SELECT strftime(order_date, '%Y-%m') AS m, count(*), count(DISTINCT sku),
               count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM tx WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1""").fetchall()
    assert [r.order_month for r in got] == [e[0] for e in exact]
    for r, e in zip(got, exact):
        assert r.lines == e[1]
        assert within(r.skus, e[2], 0.05)
        assert within(r.customers, e[3], 0.05)
        assert within(r.invoices, e[4], 0.05)


def test_top_skus(spark, folder, con):
    got = {r.sku: r for r in jobs.approx_top_skus(spark, folder).collect()}
    counts = dict(con.execute("SELECT sku, count(*) FROM tx GROUP BY sku").fetchall())
    n = sum(counts.values())
    for sku, c in counts.items():
        if c >= 0.005 * n:
            assert sku in got
        if c < 0.0025 * n:
            assert sku not in got
    for sku, r in got.items():
        assert abs(r.estimated_lines - counts[sku]) <= 0.001 * n
        assert r.share_pct == pytest.approx(100 * r.estimated_lines / n)


def test_price_quantiles(spark, folder, con):
    con.execute(f"CREATE OR REPLACE VIEW cat AS {reference_sql('sku_catalog')}")
    got = jobs.approx_price_quantiles(spark, folder).collect()
    prices = {}
    for tier, price in con.execute(
            "SELECT price_tier, CAST(unit_price AS DOUBLE) FROM tx JOIN cat USING (sku)").fetchall():
        prices.setdefault(tier, []).append(price)
    assert [r.price_tier for r in got] == sorted(prices, key=lambda t: (t is None, t))
    for r in got:
        values = sorted(prices[r.price_tier])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            # Ranks held by v among the sorted prices, repeats included.
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r.price_tier, q, v)


def test_heavy_hitters_with_a_hot_value(spark):
    rng = random.Random(7)
    # Made-up items: one holds a third of the rows, a few are warm, the
    # rest form a long tail of rare values, plus NULLs.
    rows = (["hot"] * 30_000 + [f"warm{i}" for i in range(10) for _ in range(900)]
            + [f"tail{rng.randrange(20_000)}" for _ in range(51_000)] + [None] * 500)
    rng.shuffle(rows)
    df = spark.createDataFrame([(r,) for r in rows], "item string").repartition(6)
    got = {r.item: r.estimated_lines for r in heavy_hitters(df, "item", counters=200).collect()}
    n = sum(1 for r in rows if r is not None)
    truth = {}
    for r in rows:
        if r is not None:
            truth[r] = truth.get(r, 0) + 1
    assert "hot" in got and all(f"warm{i}" in got for i in range(10))
    for item, est in got.items():
        assert truth[item] - n / 201 <= est <= truth[item]
    assert not any(item.startswith("tail") for item in got)
