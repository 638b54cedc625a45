"""Laws the reports must keep on any input, and independence from row
order and partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skupulse.operators import activity, catalog, churn, cleaning, risk
from skupulse.sources import load_tables
from tests.compare import normalize_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return load_tables(spark, f"{data_dir()}/{request.param}")


@pytest.fixture(scope="module")
def built(tables):
    tx = cleaning.clean_transactions(tables.invoice_lines, tables.admin_codes)
    grid = activity.sku_activity(tx)
    return tx, grid, churn.sku_churn(grid), catalog.sku_catalog(tx, tables.price_bands)


def test_monthly_status_laws(built):
    _, grid, statuses, _ = built
    skus = grid.select("sku").distinct().count()
    active = {r.month: r.n for r in grid.groupBy("month").agg(
        F.sum("is_active").alias("n")).collect()}
    months = sorted(active)
    report = {r.month: r for r in churn.monthly_retention(statuses).collect()}
    for i, month in enumerate(months):
        r = report[month]
        assert r.retained + r.churned + r.new_skus + r.reactivated + r.dormant == skus
        assert r.new_skus + r.retained + r.reactivated == active[month]
        assert r.retained + r.churned == (active[months[i - 1]] if i else 0)
    assert statuses.where(F.col("sku_status") == "other").count() == 0


def test_watchlist_matches_tier_totals(built):
    _, grid, _, cat = built
    flags = risk.at_risk_skus(grid)
    watch = risk.risk_watchlist(flags, cat).count()
    per_tier = risk.risk_by_price_tier(flags, cat).agg(F.sum("total_at_risk")).first()[0]
    assert watch == (per_tier or 0)


def test_revenue_reconciles(built):
    tx, _, _, cat = built
    assert tx.agg(F.sum("line_revenue")).first()[0] == cat.agg(F.sum("total_revenue")).first()[0]


def test_row_order_and_partitioning_do_not_matter(spark, tables):
    raw = tables.invoice_lines
    shuffled = raw.orderBy(F.rand(11)).repartition(7)

    def reports(r):
        tx = cleaning.clean_transactions(r, tables.admin_codes)
        statuses = churn.sku_churn(activity.sku_activity(tx))
        return (churn.monthly_retention(statuses).collect(),
                Counter(normalize_rows(catalog.sku_catalog(tx, tables.price_bands).collect())))

    assert reports(raw) == reports(shuffled)


# Made-up activity timelines: one product's twelve monthly line counts.
timelines = st.lists(st.lists(st.integers(min_value=0, max_value=3), min_size=12, max_size=12),
                     min_size=1, max_size=6)


def brute_force_statuses(counts: list[int]) -> list[str]:
    flags = [1 if c > 0 else 0 for c in counts]
    out = []
    for i, now in enumerate(flags):
        lag = [flags[i - k] if i - k >= 0 else 0 for k in (1, 2, 3)]
        if now and lag[0]:
            out.append("retained")
        elif now and (lag[1] or lag[2]):
            out.append("reactivated")
        elif now:
            out.append("new")
        else:
            out.append("churned" if lag[0] else "dormant")
    return out


@settings(max_examples=15, deadline=None)
@given(timelines)
def test_statuses_match_brute_force(spark, products):
    rows = [(f"P{p}", f"2010-{m + 1:02d}", n, None, 1 if n else 0)
            for p, counts in enumerate(products) for m, n in enumerate(counts)]
    grid = spark.createDataFrame(rows, "sku string, month string, orders bigint, "
                                       "revenue decimal(18,2), is_active int")
    got = {}
    for r in churn.sku_churn(grid).orderBy("sku", "month").collect():
        got.setdefault(r.sku, []).append(r.sku_status)
    for p, counts in enumerate(products):
        assert got[f"P{p}"] == brute_force_statuses(counts)
