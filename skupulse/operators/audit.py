"""Raw-data audit: counts, junk codes, date checks and arrival timing.

Every audit reads the raw export once. Counts that belong together are
computed in a single aggregate rather than one scan each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, AnalysisConfig
from skupulse.functions.expressions import (
    month_label,
    normalize_order_date,
    pct,
    utc_date,
)
from skupulse.operators.cleaning import ADMIN_FLAG, keep_condition, with_admin_flag
from skupulse.schemas import MONEY_TYPE


def raw_preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """A first look at ``n`` unchanged raw lines (whichever come first)."""
    return raw.limit(n)


def raw_audit_counts(raw: DataFrame) -> DataFrame:
    """All lines, lines without customer, returns and bad prices, in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(F.col("quantity") < 0).alias("return_rows"),
        F.count_if(F.col("price") <= 0).alias("bad_price_rows"),
    )


def raw_row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("total_rows"))


def missing_customer_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"))


def return_row_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count_if(F.col("quantity") < 0).alias("return_rows"))


def bad_price_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count_if(F.col("price") <= 0).alias("bad_price_rows"))


def junk_stock_codes(raw: DataFrame, admin_codes: DataFrame, n: int = 30,
                     config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``n`` most frequent raw code and description pairs whose code is
    an admin code or too short to be a product. Groups use raw values."""
    flagged = with_admin_flag(raw, admin_codes)
    code = F.trim(F.col("stock_code"))
    junk = (F.length(code) < config.min_code_length) | F.col(ADMIN_FLAG)
    return (flagged.where(code.isNotNull() & junk)
            .groupBy("stock_code", "description")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("row_count"), F.asc_nulls_first("stock_code"),
                     F.asc_nulls_first("description"))
            .limit(n))


def date_normalization_check(raw: DataFrame, n: int = 10) -> DataFrame:
    """Raw invoice date text beside its normalised date for ``n`` lines."""
    return raw.select("invoice_date",
                      normalize_order_date(F.col("invoice_date")).alias("order_date")).limit(n)


def unparsed_invoice_dates(raw: DataFrame, admin_codes: DataFrame,
                           config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoice date texts that do not normalise, with their lines and how
    many of those lines cleaning keeps."""
    flagged = with_admin_flag(raw, admin_codes)
    bad = flagged.where(normalize_order_date(F.col("invoice_date")).isNull())
    return (bad.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(keep_condition(config)).alias("clean_lines"))
        .orderBy(F.desc("lines"), F.asc_nulls_first("invoice_date")))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per sale month: lines, late lines (arriving more than a day after
    the sale), the worst delay and lines arriving after the month closed
    (on or after the 2nd of the next month, UTC)."""
    sale = normalize_order_date(F.col("invoice_date"))
    dated = raw.select(sale.alias("sale_date"), utc_date(F.col("loaded_at")).alias("load_date"))
    dated = dated.where(F.col("sale_date").isNotNull())
    delay = F.datediff("load_date", "sale_date")
    closing = F.date_add(F.add_months(F.trunc("sale_date", "month"), 1), 1)
    per_month = dated.groupBy(month_label(F.col("sale_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > 1).alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.count_if(F.col("load_date") >= closing).alias("lines_after_month_end"),
    )
    return per_month.select(
        "order_month", "lines", "late_lines",
        pct(F.col("late_lines"), F.col("lines")).alias("pct_late"),
        "max_delay_days", "lines_after_month_end").orderBy("order_month")


def cancellations_by_month(raw: DataFrame) -> DataFrame:
    """Cancelled invoices (number starting with C), their lines, units and
    value per sale month."""
    sale = normalize_order_date(F.col("invoice_date"))
    cancelled = raw.where(sale.isNotNull() & F.trim(F.col("invoice")).startswith("C"))
    quantity = F.col("quantity")
    value = quantity * F.col("price").try_cast("decimal(24,6)")
    return (cancelled.groupBy(month_label(sale).alias("order_month")).agg(
        F.count_distinct("invoice").alias("cancelled_invoices"),
        F.count(F.lit(1)).alias("cancelled_lines"),
        (-F.sum(quantity)).cast("bigint").alias("units_cancelled"),
        F.round(-F.sum(value), 2).cast(MONEY_TYPE).alias("value_cancelled"),
    ).orderBy("order_month"))
