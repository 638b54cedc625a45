"""Reports worked out by hand on a few made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from skupulse.operators import audit, catalog, sales
from skupulse.plans import jobs, stages
from skupulse.sources import load_tables
from tests.conftest import data_dir
from tests.test_fixtures import admin, raw_frame  # the fixture ``admin`` is used below

__all__ = ["admin"]
DAY = dt.date


def test_returns_meet_the_latest_purchase(spark, admin):
    raw = raw_frame(spark, [
        {"quantity": 5, "invoice_date": "1/5/10 8:00"}, {"quantity": 2, "invoice_date": "2/1/10 9:00"},
        {"quantity": -1, "invoice_date": "1/20/10 8:00"}, {"quantity": -1, "invoice_date": "1/20/10 8:00"},
        {"quantity": -3, "invoice_date": "2/1/10 7:00"},
        {"quantity": -4, "invoice_date": "1/1/10 7:00", "customer_id": 9},
        {"quantity": 9, "invoice_date": "1/2/10 7:00", "customer_id": 9},
        {"quantity": -7, "invoice_date": "2/30/10 7:00"}, {"quantity": -7, "stock_code": "POST"},
        {"quantity": -7, "customer_id": None}])
    found = sales.returns_matched_to_sales(raw, admin).orderBy("customer_id", "return_date").collect()
    assert [tuple(r) for r in found] == [
        ("502", "1234", DAY(2010, 1, 20), 2, DAY(2010, 1, 5), 15, 5, 2),
        ("502", "1234", DAY(2010, 2, 1), 3, DAY(2010, 2, 1), 0, 7, 5),
        ("9", "1234", DAY(2010, 1, 1), 4, None, None, 0, 4)]


def test_returns_netting(spark, admin):
    raw = raw_frame(spark, [{"quantity": 8}, {"quantity": 2, "description": " "}, {"quantity": -3},
                            {"quantity": -1, "description": None}, {"quantity": -9, "price": 0.0}])
    assert [tuple(r) for r in sales.sku_returns_netting(raw, admin).collect()] == [("1234", 8, 4, 2, 4, 50.0)]


def test_survival_counts_living_products_as_at_risk(spark):
    """Lives of 10, 10, 20 and 30 days ended; one product still sells at 20 days."""
    old, now = DAY(2010, 3, 1), DAY(2010, 12, 1)
    rows = [("1_Budget", days, last, last) for days, last in
            ((10, old), (10, old), (20, old), (20, now), (30, old))] + [("1_Budget", None, None, None)]
    found = catalog.sku_survival_curve(spark.createDataFrame(
        rows, "price_tier string, active_lifespan_days long, first_seen_date date, last_seen_date date")).collect()
    assert [tuple(r)[1:4] for r in found] == [(10, 5, 2), (20, 3, 1), (30, 1, 1)]
    assert [r.survival_pct for r in found] == pytest.approx([60, 40, 0])


def test_previews_and_single_counts(spark):
    raw = raw_frame(spark, [{"customer_id": None}, {"quantity": -1}, {"price": 0.0}, {"price": -2.0}, {}])
    assert audit.raw_preview(raw).columns == raw.columns
    assert audit.raw_preview(raw).count() == 5
    assert tuple(audit.raw_audit_counts(raw).first()) == (5, 1, 1, 2)


def test_dashboard_holds_every_figure_of_its_reports(spark):
    folder = f"{data_dir()}/sf0.001"
    found = {(r.report, r.item, r.metric): r.value for r in stages.dashboard_metrics(spark, folder).collect()}
    expected = {}
    for name in ("monthly_retention", "status_distribution", "churn_by_price_tier", "risk_summary",
                 "risk_by_price_tier"):
        for row in getattr(jobs, name)(spark, folder).collect():
            key, *metrics = row.asDict()
            expected |= {(name, row[key], m): None if row[m] is None else float(row[m]) for m in metrics}
    assert found == expected


def test_dashboard_outlives_the_raw_log(spark, tmp_path):
    """The log changes, is refreshed, changes again and goes: the figures are those of
    the latest refresh."""
    raw, admin, bands = load_tables(spark, f"{data_dir()}/sf0.001")
    folder = tmp_path / "export"
    admin.write.parquet(f"{folder}/admin_codes.parquet")
    bands.write.parquet(f"{folder}/price_bands.parquet")
    with pytest.raises(FileNotFoundError):
        stages.dashboard_metrics(spark, str(folder))
    figures = []
    for share in (0.3, 0.6):
        raw.sample(share, seed=1).write.mode("overwrite").parquet(f"{folder}/invoice_lines.parquet")
        stages.full_refresh(spark, str(folder)).collect()
        figures.append(sorted(stages.dashboard_metrics(spark, str(folder)).collect(), key=str))
    (folder / "invoice_lines.parquet").rename(tmp_path / "archived")
    assert sorted(stages.dashboard_metrics(spark, str(folder)).collect(), key=str) == figures[1] != figures[0]
