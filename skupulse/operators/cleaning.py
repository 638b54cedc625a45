"""Cleaning the raw export into the transactions table.

A raw line is a valid sale when it has a customer, a positive quantity
and price, a product code that is neither an admin code nor shorter than
the minimum length, and a non-blank description. Cleaning is a filter
and a projection fused with the scan: it never shuffles. Rejected lines
keep the first rule they fail, so the two outputs partition the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, REJECTION_REASONS, AnalysisConfig
from skupulse.functions.expressions import normalize_order_date, normalize_sku, pct
from skupulse.functions.lookups import admin_code_flag
from skupulse.schemas import MONEY_TYPE, PRICE_TYPE, RAW_COLUMNS

ADMIN_FLAG = "_is_admin"


def with_admin_flag(raw: DataFrame, admin_codes: DataFrame) -> DataFrame:
    """Raw lines plus a boolean ``_is_admin`` column."""
    return admin_code_flag(raw, normalize_sku(F.col("stock_code")), admin_codes,
                           ADMIN_FLAG)


def keep_condition(config: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    """True exactly for lines kept by cleaning (needs ``_is_admin``)."""
    code = F.trim(F.col("stock_code"))
    description = F.col("description")
    return (F.col("customer_id").isNotNull()
            & (F.col("quantity") > 0)
            & (F.col("price") > 0)
            & ~F.col(ADMIN_FLAG)
            & code.isNotNull()
            & (F.length(code) >= config.min_code_length)
            & description.isNotNull()
            & (F.trim(description) != ""))


def rejection_reason(config: AnalysisConfig = DEFAULT_CONFIG) -> Column:
    """The first rule a line fails, or NULL for a kept line."""
    code = F.trim(F.col("stock_code"))
    quantity, price = F.col("quantity"), F.col("price")
    description = F.col("description")
    checks = [
        F.col("customer_id").isNull(),
        quantity.isNull() | (quantity <= 0),
        price.isNull() | (price <= 0),
        F.col(ADMIN_FLAG),
        code.isNull() | (F.length(code) < config.min_code_length),
        description.isNull(),
        F.trim(description) == "",
    ]
    reason = None
    for check, label in zip(checks, REJECTION_REASONS):
        reason = (F.when(check, F.lit(label)) if reason is None
                  else reason.when(check, F.lit(label)))
    return reason


def transaction_columns() -> list[Column]:
    """Projection from a kept raw line to a transactions row."""
    unit_price = F.col("price").cast(PRICE_TYPE)
    return [
        F.col("invoice").alias("order_id"),
        normalize_sku(F.col("stock_code")).alias("sku"),
        F.trim(F.col("description")).alias("product_name"),
        F.col("quantity"),
        normalize_order_date(F.col("invoice_date")).alias("order_date"),
        unit_price.alias("unit_price"),
        F.round(F.col("quantity") * unit_price, 2).cast(MONEY_TYPE).alias("line_revenue"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("country"),
    ]


def clean_transactions(raw: DataFrame, admin_codes: DataFrame,
                       config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid sale lines, normalised; repeated lines are all kept."""
    flagged = with_admin_flag(raw, admin_codes)
    return flagged.where(keep_condition(config)).select(*transaction_columns())


def rejected_lines(raw: DataFrame, admin_codes: DataFrame,
                   config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every dropped raw line, unchanged, with the first rule it fails."""
    flagged = with_admin_flag(raw, admin_codes)
    return (flagged.withColumn("reason", rejection_reason(config))
            .where(F.col("reason").isNotNull())
            .select(*RAW_COLUMNS, "reason"))


def rejection_reasons(raw: DataFrame, admin_codes: DataFrame,
                      config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dropped lines per first failing rule, with their share of raw lines.

    One pass: the reason is computed per line and aggregated with partial
    aggregation; the raw total comes from the same aggregate, summed over
    every reason including the kept lines' NULL.
    """
    flagged = with_admin_flag(raw, admin_codes)
    per_reason = (flagged.groupBy(rejection_reason(config).alias("reason"))
                  .agg(F.count(F.lit(1)).alias("row_count")))
    order = F.array(*[F.lit(r) for r in REJECTION_REASONS])
    total = F.sum("row_count").over(Window.partitionBy())
    return (per_reason
            .withColumn("pct_of_raw", pct(F.col("row_count"), total))
            .where(F.col("reason").isNotNull())
            .orderBy(F.array_position(order, F.col("reason")))
            .select("reason", "row_count", "pct_of_raw"))


def cleaning_counts(raw: DataFrame, admin_codes: DataFrame,
                    config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw audit counts and the clean count from one pass over the raw log."""
    flagged = with_admin_flag(raw, admin_codes)
    return flagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer_id"),
        F.count_if(F.col("quantity") < 0).alias("return_rows"),
        F.count_if(F.col("price") <= 0).alias("bad_price_rows"),
        F.count_if(keep_condition(config)).alias("clean_rows"),
    )


def cleaning_loss(raw: DataFrame, admin_codes: DataFrame,
                  config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines, clean lines and the percent removed by cleaning."""
    counts = cleaning_counts(raw, admin_codes, config)
    return counts.select(
        "raw_rows", "clean_rows",
        pct(F.col("raw_rows") - F.col("clean_rows"), F.col("raw_rows")).alias("pct_removed"))
