"""Learned models checked on held-out months: the churn and silence
scores by area under the ROC curve against what actually happened, the
demand forecast by its error on a month whose outcome is known."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skupulse.operators import activity, cleaning, models
from skupulse.plans import jobs
from skupulse.sources import load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="module")
def grid(spark, folder):
    t = load_tables(spark, folder)
    return activity.sku_activity(cleaning.clean_transactions(t.invoice_lines, t.admin_codes))


def test_churn_scores_rank_november_silence(spark, folder, grid):
    scores = jobs.next_month_churn_model(spark, folder)
    assert scores.columns == ["sku", "churn_probability"]
    october = grid.where((F.col("month") == "2010-10") & (F.col("is_active") == 1))
    assert sorted(r.sku for r in scores.select("sku").collect()) == \
        sorted(r.sku for r in october.select("sku").collect())
    outcome = grid.where(F.col("month") == "2010-11").select(
        "sku", (F.col("is_active") == 0).cast("double").alias("silent"))
    scored = scores.join(outcome, "sku")
    assert scored.where((F.col("churn_probability") < 0)
                        | (F.col("churn_probability") > 1)).count() == 0
    value = models.auc(scored, "silent", "churn_probability")
    assert value is None or value >= 0.65


def test_churn_scores_are_repeatable(spark, folder):
    first = {r.sku: r.churn_probability for r in jobs.next_month_churn_model(spark, folder).collect()}
    again = {r.sku: r.churn_probability for r in jobs.next_month_churn_model(spark, folder).collect()}
    assert first.keys() == again.keys()
    assert all(abs(first[k] - again[k]) < 1e-9 for k in first)


def test_churn_model_ignores_lines_after_october(spark, folder):
    """Scores depend only on lines dated up to October."""
    t = load_tables(spark, folder)
    tx = cleaning.clean_transactions(t.invoice_lines, t.admin_codes)
    early = tx.where(F.col("order_date") <= F.lit("2010-10-31").cast("date"))
    a, _ = models.next_month_churn(activity.sku_activity(tx), "2010-10")
    b, _ = models.next_month_churn(activity.sku_activity(early), "2010-10")
    left = {r.sku: r.churn_probability for r in a.collect()}
    right = {r.sku: r.churn_probability for r in b.collect()}
    assert left.keys() == right.keys()
    assert all(abs(left[k] - right[k]) < 1e-9 for k in left)


def test_silence_scores_rank_fourth_quarter_silence(spark, folder, grid):
    scores = jobs.risk_flag_model(spark, folder)
    assert scores.columns == ["sku", "silent_probability", "risk_flag"]
    outcome = grid.where(F.col("month") >= "2010-10").groupBy("sku").agg(
        (F.sum("is_active") == 0).cast("double").alias("silent"))
    value = models.auc(scores.join(outcome, "sku"), "silent", "silent_probability")
    assert value is None or value >= 0.65


def test_demand_forecast_on_a_known_month(spark, folder):
    t = load_tables(spark, folder)
    tx = cleaning.clean_transactions(t.invoice_lines, t.admin_codes)
    forecast, _ = models.december_demand(tx, forecast_month="2010-11")
    actual = models.month_day_profile(tx).where(F.col("month") == "2010-11").select(
        "sku", F.col("lines").alias("actual"))
    joined = forecast.join(actual, "sku", "left").fillna(0, ["actual"])
    row = joined.agg(
        F.avg(F.abs(F.col("forecast_lines") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("lines_to_date") * 30 / 9 - F.col("actual"))).alias("naive"),
        F.avg("actual").alias("mean")).first()
    assert row.mae <= 1.25 * row.naive
    assert row.mae <= 0.5 * row.mean
    assert joined.where(F.col("forecast_lines") < F.col("lines_to_date")).count() == 0


def test_december_forecast_covers_every_dated_product(spark, folder):
    out = jobs.december_demand_forecast(spark, folder)
    assert out.columns == ["sku", "lines_to_date", "forecast_lines"]
    t = load_tables(spark, folder)
    tx = cleaning.clean_transactions(t.invoice_lines, t.admin_codes)
    dated = tx.where(F.col("order_date").isNotNull()).select("sku").distinct().count()
    assert out.count() == dated == out.select("sku").distinct().count()
