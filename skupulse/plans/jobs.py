"""Report jobs: each loads the export folder and returns one report.

Every job takes a SparkSession and the folder holding
``invoice_lines.parquet``, ``admin_codes.parquet`` and
``price_bands.parquet``. Audits read the raw tables. All other reports read
the stored tables (``skupulse.plans.stages``), which the first of them
builds and later ones share for as long as the export stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.config import session_config
from skupulse.operators import activity as activity_ops
from skupulse.operators import approx as approx_ops
from skupulse.operators import audit as audit_ops
from skupulse.operators import catalog as catalog_ops
from skupulse.operators import churn as churn_ops
from skupulse.operators import cleaning as cleaning_ops
from skupulse.operators import demand as demand_ops
from skupulse.operators import exits as exit_ops
from skupulse.operators import lifecycle as lifecycle_ops
from skupulse.operators import lineage as lineage_ops
from skupulse.operators import models as model_ops
from skupulse.operators import reach as reach_ops
from skupulse.operators import revisions as revision_ops
from skupulse.operators import risk as risk_ops
from skupulse.operators import sales as sales_ops
from skupulse.operators import sequences as sequence_ops
from skupulse import sources
from skupulse.plans.stages import Analysis
from skupulse.sources import load_tables


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the five stored tables of this export, built if it is missing."""
    return Analysis.open(spark, folder).stored(name)


# Loading

def load_invoice_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export exactly as stored, read with its declared schema."""
    return sources.load_invoice_lines(spark, f"{folder.rstrip('/')}/invoice_lines.parquet")


# Raw audit

def raw_preview(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.raw_preview(load_tables(spark, folder).invoice_lines)


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.raw_row_count(load_tables(spark, folder).invoice_lines)


def missing_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.missing_customer_count(load_tables(spark, folder).invoice_lines)


def return_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.return_row_count(load_tables(spark, folder).invoice_lines)


def bad_price_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.bad_price_count(load_tables(spark, folder).invoice_lines)


def raw_audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.raw_audit_counts(load_tables(spark, folder).invoice_lines)


def junk_stock_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return audit_ops.junk_stock_codes(t.invoice_lines, t.admin_codes)


def date_normalization_check(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.date_normalization_check(load_tables(spark, folder).invoice_lines)


def unparsed_invoice_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return audit_ops.unparsed_invoice_dates(t.invoice_lines, t.admin_codes)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.late_arrival_report(load_tables(spark, folder).invoice_lines)


def cancellations_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return audit_ops.cancellations_by_month(load_tables(spark, folder).invoice_lines)


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning_ops.rejection_reasons(t.invoice_lines, t.admin_codes)


# Cleaning and reconciliation

def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "transactions")


def clean_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.clean_row_count(_table(spark, folder, "transactions"))


def cleaning_loss(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cleaning_ops.cleaning_loss(t.invoice_lines, t.admin_codes)


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.distinct_entities(_table(spark, folder, "transactions"))


def revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.revenue_by_year(_table(spark, folder, "transactions"))


def order_date_preview(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.order_date_preview(_table(spark, folder, "transactions"))


def country_volume(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.country_volume(_table(spark, folder, "transactions"))


def monthly_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.monthly_distinct_counts(_table(spark, folder, "transactions"))


def monthly_invoice_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.monthly_invoice_counts(_table(spark, folder, "transactions"))


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.customer_concentration(_table(spark, folder, "transactions"))


def sku_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.sku_customer_reach(_table(spark, folder, "transactions"))


def sku_returns_netting(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sales_ops.sku_returns_netting(t.invoice_lines, t.admin_codes)


def returns_matched_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sales_ops.returns_matched_to_sales(t.invoice_lines, t.admin_codes)


def returns_at_paid_price(spark: SparkSession, folder: str) -> DataFrame:
    a = Analysis.open(spark, folder)
    return sales_ops.returns_at_paid_price(
        a.tables.invoice_lines, a.tables.admin_codes, a.stored("transactions"), a.config)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return sales_ops.sales_cube(_table(spark, folder, "transactions"), _table(spark, folder, "sku_catalog"))


def customers_in_any_range(spark: SparkSession, folder: str,
                           pairs: list[tuple[reach_ops.Range, reach_ops.Range]] | None = None) -> DataFrame:
    """Buyers of pairs of date ranges (default: every two months of the year), from
    one stored summary per day. The sales are read only to build the summaries."""
    a = Analysis.open(spark, folder)
    if not a.store.exists("daily_buyers"):
        a.store.write("daily_buyers", reach_ops.daily_buyers(a.stored("transactions")))
    if pairs is None:
        pairs = reach_ops.month_pairs(a.config.analysis_year)
    return reach_ops.customers_in_ranges(a.store.read("daily_buyers"), pairs)


def buyers_after_product_exit(spark: SparkSession, folder: str) -> DataFrame:
    return exit_ops.buyers_after_product_exit(_table(spark, folder, "transactions"))


def sku_demand_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return demand_ops.sku_demand_breaks(_table(spark, folder, "transactions"))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    a = Analysis.open(spark, folder)
    return sequence_ops.purchase_sequences(a.stored("transactions"), a.store.write)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products often on the same invoice. The invoices' products are stored
    first, as the report reads them several times."""
    a = Analysis.open(spark, folder)
    baskets = a.store.write("basket_products", sales_ops.basket_products(a.stored("transactions")))
    return sales_ops.bought_together(baskets)


# Catalog

def likely_duplicate_skus(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.likely_duplicate_skus(_table(spark, folder, "sku_catalog"))


def sku_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.sku_survival_curve(_table(spark, folder, "sku_catalog"))


def sku_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "sku_catalog")


def top_skus_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.top_skus_by_revenue(_table(spark, folder, "sku_catalog"))


def sku_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.sku_name_variants(_table(spark, folder, "transactions"))


def price_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ops.price_tier_distribution(_table(spark, folder, "sku_catalog"))


# Monthly activity

def monthly_sku_sales(spark: SparkSession, folder: str) -> DataFrame:
    return activity_ops.monthly_sku_sales(_table(spark, folder, "transactions"), config=session_config(spark))


def monthly_sku_sales_full(spark: SparkSession, folder: str) -> DataFrame:
    return activity_ops.monthly_sku_sales_full(_table(spark, folder, "transactions"), config=session_config(spark))


def sku_activity(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "sku_activity")


def activity_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return activity_ops.activity_row_count(_table(spark, folder, "sku_activity"))


def activity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return activity_ops.activity_lookup(_table(spark, folder, "sku_activity"))


def activity_split(spark: SparkSession, folder: str) -> DataFrame:
    return activity_ops.activity_split(_table(spark, folder, "sku_activity"))


# Churn

def sku_churn(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "sku_churn")


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return churn_ops.status_distribution(_table(spark, folder, "sku_churn"))


def monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: status counts and retention rate per month."""
    return churn_ops.monthly_retention(_table(spark, folder, "sku_churn"))


def retention_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention as published at each month's close, beside today's rate."""
    t = load_tables(spark, folder)
    return revision_ops.retention_revisions(t.invoice_lines, t.admin_codes, session_config(spark))


def churn_by_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    return churn_ops.churn_by_price_tier(_table(spark, folder, "sku_churn"), _table(spark, folder, "sku_catalog"))


def product_lineage_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn with recoded products followed from code to code."""
    a = Analysis.open(spark, folder)
    catalog = a.stored("sku_catalog")
    products = lineage_ops.lasting_products(lineage_ops.successions(catalog, a.store.write), a.store.write)
    return lineage_ops.product_lineage_churn(a.stored("sku_activity"), catalog, products, a.config)


def status_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_ops.status_transition_matrix(_table(spark, folder, "sku_churn"))


def sku_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_ops.sku_cohort_retention(_table(spark, folder, "sku_activity"))


def sku_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_ops.sku_activity_streaks(_table(spark, folder, "sku_activity"))


def months_since_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_ops.months_since_last_sale(_table(spark, folder, "sku_activity"))


def monthly_active_skus_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_ops.monthly_active_skus_by_tier(_table(spark, folder, "sku_churn"), _table(spark, folder, "sku_catalog"))


# Risk

def at_risk_skus(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "at_risk_skus")


def risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return risk_ops.risk_summary(_table(spark, folder, "at_risk_skus"))


def risk_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return risk_ops.risk_watchlist(_table(spark, folder, "at_risk_skus"), _table(spark, folder, "sku_catalog"))


def risk_by_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    return risk_ops.risk_by_price_tier(_table(spark, folder, "at_risk_skus"), _table(spark, folder, "sku_catalog"))


def at_risk_revenue_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return risk_ops.at_risk_revenue_exposure(_table(spark, folder, "sku_activity"), _table(spark, folder, "sku_catalog"))


# Approximate checks

def approx_distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_distinct_entities(_table(spark, folder, "transactions"))


def approx_monthly_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_monthly_distinct(_table(spark, folder, "transactions"))


def approx_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_top_skus(_table(spark, folder, "transactions"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_price_quantiles(_table(spark, folder, "transactions"), _table(spark, folder, "sku_catalog"))


# Learned models

ANALYSIS_YEAR_OCTOBER_END = "2010-10-31"


def next_month_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probabilities for November of October's active products,
    learned only from lines dated up to the end of October."""
    tx = _table(spark, folder, "transactions")
    known = tx.where(F.col("order_date") <= F.lit(ANALYSIS_YEAR_OCTOBER_END).cast("date"))
    scored, _ = model_ops.next_month_churn(activity_ops.sku_activity(known), "2010-10")
    return scored


def risk_flag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learned chance of no sales in October to December beside the fixed
    rule's flag, for each product that sold before October."""
    activity = _table(spark, folder, "sku_activity")
    scored, _ = model_ops.quarter_silence(activity)
    flags = risk_ops.at_risk_skus(activity).select("sku", "risk_flag")
    return scored.join(flags, "sku", "left").select("sku", "silent_probability", "risk_flag")


def december_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Full-month December line forecast per product from its first nine
    days and its earlier months."""
    forecast, _ = model_ops.december_demand(_table(spark, folder, "transactions"))
    return forecast


def monthly_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer retention per month: the lifecycle rules applied to customers."""
    return churn_ops.monthly_customer_retention(_table(spark, folder, "transactions"), config=session_config(spark))


def price_tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose mean-price tier differs between the halves of the year."""
    t = load_tables(spark, folder)
    return catalog_ops.price_tier_migration(_table(spark, folder, "transactions"), t.price_bands, config=session_config(spark))
