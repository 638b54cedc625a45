"""Returns at paid prices, buyers of date ranges, lasting products, demand levels,
purchase orders and version differences, worked out by hand or by brute force. All
rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skupulse.functions.tasks import find_breaks, split_into_levels
from skupulse.operators import catalog, demand, lineage, reach, sales, sequences
from skupulse.operators.cleaning import clean_transactions
from skupulse.plans import jobs
from tests.conftest import data_dir
from tests.test_fixtures import admin, bands, raw_frame  # fixtures

__all__ = ["admin", "bands"]


def test_returns_take_the_price_of_their_day(spark, admin):
    raw = raw_frame(spark, [
        *[{"invoice_date": "1/5/10", "price": p} for p in (2.0, 3.0, 3.0, 2.0, 9.0)],
        {"invoice_date": "6/1/10", "price": 4.125},
        *[{"invoice": n, "invoice_date": d, "quantity": -3, "price": 50.0} for n, d in (
            ("before", "1/4/10"), ("same day", "1/5/10"), ("months later", "5/31/10"), ("last", "12/9/10"), ("x", "?"))]])
    found = sales.returns_at_paid_price(raw, admin, clean_transactions(raw, admin)).collect()
    day = dt.date
    assert {r.invoice: (r.price_since, r.paid_price, r.return_value) for r in found} == {
        "before": (None, None, None), "same day": (day(2010, 1, 5), Decimal("2.0000"), Decimal("6.00")),
        "months later": (day(2010, 1, 5), Decimal("2.0000"), Decimal("6.00")),
        "last": (day(2010, 6, 1), Decimal("4.1250"), Decimal("12.38"))}


def test_cube_counts_each_customer_once(spark):
    lines = spark.createDataFrame(
        [("A", "c1", None, dt.date(2010, 1, 2)), ("A", "c1", "UK", dt.date(2010, 2, 2)), ("B", "c1", "UK", None)],
        "sku string, customer_id string, country string, order_date date").withColumn(
        "line_revenue", F.lit(Decimal("1.50")))
    catalog = spark.createDataFrame([("A", "1_Budget"), ("B", "2_Value")], "sku string, price_tier string")
    found = {(r.price_tier, r.country, r.order_month, r.by_tier, r.by_country, r.by_month): (r.lines, r.customers)
             for r in sales.sales_cube(lines, catalog).collect()}
    assert found[None, None, None, 0, 0, 0] == (3, 1)
    assert found[None, None, None, 0, 1, 0] == found[None, None, None, 0, 0, 1] == (1, 1)
    assert found["1_Budget", None, None, 1, 0, 0] == (2, 1)
    assert len(found) == 3 + (3 + 3 + 3) + (2 + 2 + 3) + 1


def test_buyers_of_ranges(spark):
    rng = random.Random(4)
    start = dt.date(2010, 1, 1)
    rows = [(start + dt.timedelta(rng.randrange(90)), str(rng.randrange(30_000))) for _ in range(90_000)]
    days = reach.daily_buyers(spark.createDataFrame([*rows, (None, "x")], "order_date date, customer_id string"))
    ranges = [(start, start), (start, start + dt.timedelta(40)), (start + dt.timedelta(20), start + dt.timedelta(400)),
              (dt.date(2012, 1, 1), dt.date(2012, 2, 1))]
    found = reach.customers_in_ranges(days, list(combinations(ranges, 2))).collect()
    assert len(found) == 6
    for r in found:
        a, b = ({c for d, c in rows if first <= d <= last}
                for first, last in ((r.from_a, r.to_a), (r.from_b, r.to_b)))
        for estimate, exact in ((r.buyers_a, a), (r.buyers_b, b), (r.buyers_any, a | b)):
            assert abs(estimate - len(exact)) <= 0.05 * len(exact)
        assert abs(r.buyers_both - len(a & b)) <= 0.05 * len(a | b)


def test_codes_that_follow_each_other_are_one_product(spark):
    chain = [(f"S{i:02d}", f"S{(i * 7) % 40:02d}") for i in range(1, 40)] + [("X2", "X1"), ("X2", "X3")]
    tables = {}

    def store(name, df):
        tables[name] = spark.createDataFrame(df.collect(), df.schema)
        return tables[name]

    found = dict(map(tuple, lineage.lasting_products(spark.createDataFrame(chain, "sku_a string, sku_b string"), store).collect()))
    groups = {s: {s} for pair in chain for s in pair}
    for a, b in chain:
        merged = groups[a] | groups[b]
        for s in merged:
            groups[s] = merged
    assert found == {s: min(g) for s, g in groups.items()}


def test_successions_hold_together_what_all_pairs_do(spark):
    """Made-up products of a few similar names, many of them under the same one."""
    rng = random.Random(5)
    start, rows = dt.date(2010, 1, 1), []
    for i in range(240):
        begun = start + dt.timedelta(rng.randrange(60))
        name = rng.choice(["RED TIN MUG", "MUG RED TIN LARGE", "TIN MUG RED SMALL", f"BAG {i % 9} OF FELT", f"BOX {i}", " "])
        rows.append((f"{i:03d}", name, begun, begun + dt.timedelta(rng.choice([2, 20, 58]))))
    rows += [("N1", "RED TIN MUG", None, None), ("N2", None, start, start)]
    products = spark.createDataFrame(rows, "sku string, product_name string, first_seen_date date, last_seen_date date")

    def store(name, df):
        return spark.createDataFrame(df.collect(), df.schema)

    pairs = catalog.likely_duplicate_skus(products).where("gap_days > 0")
    links = store("links", lineage.successions(products, store))
    assert {(r.sku_a, r.sku_b) for r in links.collect()} <= {(r.sku_a, r.sku_b) for r in pairs.collect()}
    assert links.count() < 3 * len(rows) < pairs.count()
    found, expected = (set(map(tuple, lineage.lasting_products(each, store).collect())) for each in (links, pairs))
    assert found == expected


def cheapest_levels(series, least) -> tuple[int, ...]:
    """The first week of each level, by trying every split."""
    n = len(series)
    price = math.log(n) * float(np.mean(np.diff(series) ** 2))
    splits = [s for k in range(n // least) for s in combinations(range(least, n - least + 1), k)
              if all(b - a >= least for a, b in zip(s, s[1:]))]

    def cost(split):
        parts = np.split(np.array(series, float), split)
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(split), 7)

    return (0, *min(splits, key=lambda s: (cost(s), len(s), s)))


def test_levels_against_every_split():
    rng = np.random.default_rng(8)
    series = [rng.poisson(np.repeat(rng.integers(0, 9, 4), 4)) for _ in range(150)]
    series += [np.zeros(16, int), np.full(16, 3), np.arange(16) % 2, np.repeat([0, 5], 8), np.repeat([5, 0, 5, 0], 4)]
    for least in (3, 4, 20):
        found = split_into_levels(np.array(series), least)
        for lines, begins in zip(series, found):
            expected = cheapest_levels(lines, least) if least < 20 else (0,)
            assert tuple(np.flatnonzero(begins)) == expected, lines


def test_a_new_level_is_found_in_the_lines(spark):
    monday = dt.date(2010, 3, 1)
    rows = [("A", demand.FIRST_WEEK + dt.timedelta(7 * w + w % 7)) for w in range(13) for _ in range(5)]
    found = demand.sku_demand_breaks(spark.createDataFrame([*rows, ("A", None), ("B", monday)], "sku string, order_date date"))
    assert [tuple(r) for r in found.collect()] == [("A", monday, 5.0, 0.0)]
    assert list(find_breaks(4)(iter([]))) == []


def test_purchase_orders(spark):
    told = {"1": "ABC", "2": "AB", "3": "BA", "4": "A", "5": "D"}
    rows = [(c, s, dt.date(2010, 1, 1 + i)) for c, skus in told.items() for i, s in enumerate(skus)]
    rows += [("5", "A", dt.date(2010, 1, 1)), ("5", "B", None), *rows]
    lines = spark.createDataFrame(rows, "customer_id string, sku string, order_date date")
    found = {"".join(r.products): (r.customers, r.customers_pct, r.follow_pct)
             for r in sequences.purchase_sequences(lines, lambda name, df: df, one_in=5).collect()}
    assert found == {"AB": (2, 40.0, 40.0), "BA": (1, 20.0, pytest.approx(100 / 3)), "AC": (1, 20.0, 20.0),
                     "BC": (1, 20.0, pytest.approx(100 / 3)), "ABC": (1, 20.0, 50.0)}


def test_ranges_are_answered_from_the_stored_days(spark):
    folder = f"{data_dir()}/sf0.001"
    assert jobs.customers_in_any_range(spark, folder).count() == 66
