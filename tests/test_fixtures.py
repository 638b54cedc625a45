"""Expected values on small hand-made exports: one line per cleaning rule,
the date forms, a seven-product year worked out by hand, and single
cases for mean prices, names, statuses and trends. All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_ADMIN_CODES, DEFAULT_PRICE_BANDS
from skupulse.functions.expressions import normalize_order_date
from skupulse.operators import activity, audit, catalog, churn, cleaning, risk, sales
from skupulse.schemas import INVOICE_LINES

LOADED = dt.datetime(2011, 1, 1, 3, 0, tzinfo=dt.timezone.utc)


def raw_frame(spark, rows):
    """Rows as dicts over the export's columns; missing keys take defaults."""
    base = {"invoice": "1001", "stock_code": "1234", "description": "Tin", "quantity": 1,
            "invoice_date": "1/5/10 8:26", "price": 2.0, "customer_id": 502,
            "country": "UK", "loaded_at": LOADED}
    data = [tuple({**base, **r}[f.name] for f in INVOICE_LINES.fields) for r in rows]
    return spark.createDataFrame(data, INVOICE_LINES)


@pytest.fixture(scope="module")
def admin(spark):
    return spark.createDataFrame([(c, "fee") for c in DEFAULT_ADMIN_CODES],
                                 "code string, meaning string")


@pytest.fixture(scope="module")
def bands(spark):
    return spark.createDataFrame(list(DEFAULT_PRICE_BANDS),
                                 "price_tier string, lower_price double, upper_price double")


# Cleaning rules, one line each

RULE_ROWS = [
    {"stock_code": " 10002r ", "description": " Mug ", "quantity": 3, "price": 1.25,
     "customer_id": 501},
    {"stock_code": " 10002r ", "description": " Mug ", "quantity": 3, "price": 1.25,
     "customer_id": 501},
    {"invoice_date": None, "country": None},
    {"customer_id": None},
    {"quantity": -2},
    {"quantity": 0},
    {"quantity": None},
    {"price": 0.0},
    {"price": -1.0},
    {"price": None},
    {"stock_code": " post ", "description": "Fee"},
    {"stock_code": "PADS", "description": "Fee"},
    {"stock_code": "BANK CHARGES", "description": "Fee"},
    {"stock_code": " AB1 "},
    {"stock_code": None},
    {"description": None},
    {"description": " "},
    {"stock_code": "D", "description": "Fee", "quantity": -1, "price": 0.0, "customer_id": None},
]


def test_cleaning_rules(spark, admin):
    raw = raw_frame(spark, RULE_ROWS)
    counts = audit.raw_audit_counts(raw).first()
    assert (counts.total_rows, counts.missing_customer_id, counts.return_rows,
            counts.bad_price_rows) == (18, 2, 2, 3)
    assert audit.junk_stock_codes(raw, admin).count() == 5
    loss = cleaning.cleaning_loss(raw, admin).first()
    assert (loss.raw_rows, loss.clean_rows, loss.pct_removed) == (18, 3, 83.3)
    tx = cleaning.clean_transactions(raw, admin)
    mugs = tx.where(F.col("sku") == "10002R").collect()
    assert len(mugs) == 2
    assert all(m.product_name == "Mug" and m.line_revenue == Decimal("3.75")
               and m.customer_id == "501" for m in mugs)
    tin = tx.where(F.col("sku") == "1234").first()
    assert tin.order_date is None and tin.country is None
    entities = sales.distinct_entities(tx).first()
    assert (entities.total_skus, entities.total_customers) == (2, 2)
    reasons = cleaning.rejected_lines(raw, admin).groupBy("reason").count()
    assert sum(r["count"] for r in reasons.collect()) == 15


# Dates

DATES = [
    ("12/1/09 7:45", dt.date(2009, 12, 1)),
    ("01/05/10 08:26", dt.date(2010, 1, 5)),
    ("1/5/10", dt.date(2010, 1, 5)),
    ("1/5/10 25:99", dt.date(2010, 1, 5)),
    ("1/5/99 8:00", dt.date(2099, 1, 5)),
    ("12/1/2009 7:45", None),
    ("2/30/10 8:00", None),
    ("2010-01-05 08:26", None),
    ("  3/21/10 12:04", dt.date(2010, 3, 21)),
    (None, None),
]


def test_date_forms(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r.d for r in df.select(normalize_order_date(F.col("t")).alias("d")).collect()]
    assert got == [d for _, d in DATES]


# A year worked out by hand

YEAR = {
    # sku: (price, December 2009 lines, lines per month of 2010)
    "A001": (1.99, 0, [1, 1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 1]),
    "B002": (2.00, 1, [1, 1, 1, 1, 1, 1, 1, 1, 1, 3, 2, 1]),
    "C003": (5.00, 0, [0, 0, 0, 0, 0, 0, 0, 0, 0, 3, 0, 0]),
    "D004": (15.00, 0, [1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]),
    "E005": (50.00, 0, [0, 0, 0, 0, 0, 0, 0, 0, 0, 2, 1, 0]),
    "F006": (49.99, 0, [0, 0, 0, 0, 0, 0, 0, 0, 0, 2, 2, 0]),
    "G007": (4.99, 1, [0] * 12),
}


@pytest.fixture(scope="module")
def year(spark, admin, bands):
    rows = []
    for sku, (price, december, months) in YEAR.items():
        rows += [{"stock_code": sku, "description": sku, "price": price, "quantity": 2,
                  "customer_id": 501, "invoice_date": "12/15/09 10:00"}] * december
        for m, n in enumerate(months, start=1):
            rows += [{"stock_code": sku, "description": sku, "price": price, "quantity": 2,
                      "customer_id": 501, "invoice_date": f"{m}/15/10 10:00"}] * n
    tx = cleaning.clean_transactions(raw_frame(spark, rows), admin)
    grid = activity.sku_activity(tx)
    statuses = churn.sku_churn(grid)
    cat = catalog.sku_catalog(tx, bands)
    flags = risk.at_risk_skus(grid)
    return tx, grid, statuses, cat, flags


def test_year_catalog(year):
    tx, _, _, cat, _ = year
    assert tx.count() == 34
    rows = {r.sku: r for r in cat.collect()}
    expected = {"A001": ("1_Budget", 334, "23.88"), "B002": ("2_Value", 365, "64.00"),
                "C003": ("3_Mid", 0, "30.00"), "D004": ("4_Premium", 0, "30.00"),
                "E005": ("5_Luxury", 31, "300.00"), "F006": ("4_Premium", 31, "399.92"),
                "G007": ("2_Value", 0, "9.98")}
    for sku, (tier, lifespan, revenue) in expected.items():
        r = rows[sku]
        assert (r.price_tier, r.active_lifespan_days, r.total_revenue) == \
            (tier, lifespan, Decimal(revenue)), sku


def test_year_revenue_and_grid(year):
    tx, grid, _, _, _ = year
    by_year = {r[0]: tuple(r[1:]) for r in sales.revenue_by_year(tx).collect()}
    assert by_year["2009"] == (2, 2, 1, Decimal("13.98"))
    assert by_year["2010"] == (32, 6, 1, Decimal("843.80"))
    assert grid.count() == 72
    split = {r.is_active: (r.row_count, r.pct) for r in activity.activity_split(grid).collect()}
    assert split == {1: (24, 33.3), 0: (48, 66.7)}


def test_year_statuses(year):
    _, _, statuses, _, _ = year
    a001 = [r.sku_status for r in statuses.where(F.col("sku") == "A001").orderBy("month").collect()]
    assert a001 == ["new", "retained", "churned", "reactivated", "churned", "dormant",
                    "reactivated", "churned", "dormant", "dormant", "new", "retained"]
    b002 = statuses.where((F.col("sku") == "B002") & (F.col("month") == "2010-01")).first()
    assert b002.sku_status == "new"
    dist = {r[0]: (r[1], r[2]) for r in churn.status_distribution(statuses).collect()}
    assert dist == {"dormant": (41, 56.9), "retained": (15, 20.8), "churned": (7, 9.7),
                    "new": (7, 9.7), "reactivated": (2, 2.8)}


def test_year_monthly_retention(year):
    _, _, statuses, _, _ = year
    expected = [
        (0, 0, 3, 0, 3, None), (2, 1, 0, 0, 3, 66.7), (1, 1, 0, 0, 4, 50.0),
        (1, 0, 0, 1, 4, 100.0), (1, 1, 0, 0, 4, 50.0), (1, 0, 0, 0, 5, 100.0),
        (1, 0, 0, 1, 4, 100.0), (1, 1, 0, 0, 4, 50.0), (1, 0, 0, 0, 5, 100.0),
        (1, 0, 3, 0, 2, 100.0), (3, 1, 1, 0, 1, 75.0), (2, 2, 0, 0, 2, 50.0)]
    got = [tuple(r)[1:] for r in churn.monthly_retention(statuses).collect()]
    assert got == expected


def test_year_risk(year):
    _, _, statuses, cat, flags = year
    summary = {r.risk_flag: (r.sku_count, r.pct_of_catalog)
               for r in risk.risk_summary(flags).collect()}
    assert summary == {"stable": (3, 50.0), "declining": (2, 33.3), "high_risk": (1, 16.7)}
    assert [r.sku for r in risk.risk_watchlist(flags, cat).collect()] == ["E005", "B002", "C003"]
    tiers = {r.price_tier: tuple(r)[1:] for r in churn.churn_by_price_tier(statuses, cat).collect()}
    assert tiers == {
        "1_Budget": (1, 3, 2, 60.0, 334.0), "2_Value": (1, 0, 11, 0.0, 365.0),
        "3_Mid": (1, 1, 0, 100.0, 0.0), "4_Premium": (2, 2, 1, 66.7, 16.0),
        "5_Luxury": (1, 1, 1, 50.0, 31.0)}
    at_risk = {r.price_tier: tuple(r)[1:] for r in risk.risk_by_price_tier(flags, cat).collect()}
    assert at_risk == {"1_Budget": (0, 0, 0), "2_Value": (0, 1, 1), "3_Mid": (1, 0, 1),
                       "4_Premium": (0, 0, 0), "5_Luxury": (0, 1, 1)}


# Single cases

@pytest.mark.parametrize("lines, mean, tier", [
    ([(1, 1.99), (1, 2.00), (1, 2.00)], "2.00", "1_Budget"),
    ([(100, 1.00), (1, 9.00)], "5.00", "3_Mid"),
    ([(1, 1.00), (1, 1.01)], "1.01", "1_Budget"),
])
def test_mean_price_and_tier(spark, admin, bands, lines, mean, tier):
    raw = raw_frame(spark, [{"quantity": q, "price": p} for q, p in lines])
    row = catalog.sku_catalog(cleaning.clean_transactions(raw, admin), bands).first()
    assert (row.avg_unit_price, row.price_tier) == (Decimal(mean), tier)


def test_tiny_prices_stay_and_count_as_activity(spark, admin):
    raw = raw_frame(spark, [{"price": 0.004}] * 3)
    tx = cleaning.clean_transactions(raw, admin)
    assert tx.count() == 3
    assert tx.agg(F.sum("line_revenue")).first()[0] == Decimal("0.00")
    cell = activity.sku_activity(tx).where(F.col("month") == "2010-01").first()
    assert cell.is_active == 1


@pytest.mark.parametrize("names, usual", [(["b", "b", "a"], "b"), (["b", "a"], "a")])
def test_usual_name(spark, admin, bands, names, usual):
    raw = raw_frame(spark, [{"description": n} for n in names])
    row = catalog.sku_catalog(cleaning.clean_transactions(raw, admin), bands).first()
    assert row.product_name == usual


def expected_status(now: int, lags: tuple[int, int, int]) -> str:
    if now == 1 and lags[0] == 1:
        return "retained"
    if now == 1 and (lags[1] == 1 or lags[2] == 1):
        return "reactivated"
    if now == 1:
        return "new"
    return "churned" if lags[0] == 1 else "dormant"


def test_every_flag_combination(spark):
    combos = list(product([0, 1], repeat=4))
    df = spark.createDataFrame(combos, "now int, l1 int, l2 int, l3 int")
    got = df.select(churn.lifecycle_status(
        F.col("now"), [F.col("l1"), F.col("l2"), F.col("l3")]).alias("s")).collect()
    assert [r.s for r in got] == [expected_status(c[0], c[1:]) for c in combos]


@pytest.mark.parametrize("q4", [(0, 5, 0), (3, 0, 1), (3, 1, 1), (1, 2, 3)])
def test_stable_trends(spark, q4):
    df = spark.createDataFrame([q4], "a long, b long, c long")
    assert df.select(risk.risk_flag(F.col("a"), F.col("b"), F.col("c"))).first()[0] == "stable"


def test_empty_export(spark, admin, bands):
    raw = raw_frame(spark, [])
    counts = audit.raw_audit_counts(raw).first()
    assert tuple(counts) == (0, 0, 0, 0)
    loss = cleaning.cleaning_loss(raw, admin).first()
    assert (loss.raw_rows, loss.clean_rows, loss.pct_removed) == (0, 0, None)
    tx = cleaning.clean_transactions(raw, admin)
    assert tx.count() == 0
    assert catalog.sku_catalog(tx, bands).count() == 0
    statuses = churn.sku_churn(activity.sku_activity(tx))
    assert statuses.count() == 0
    assert churn.monthly_retention(statuses).count() == 0
