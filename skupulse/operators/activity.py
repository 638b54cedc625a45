"""Monthly activity: product-month sales and the dense activity grid.

The grid is built without a join. One aggregation keyed by product
computes the twelve monthly line counts and revenues as conditional
aggregates (partial aggregation makes the best-selling product one row
per task before the shuffle). Each product row is then expanded into its
twelve months with ``inline``, which keeps the hash partitioning on
``sku``, so the lifecycle window that follows needs no second shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, AnalysisConfig
from skupulse.functions.expressions import month_label, share_of_total
from skupulse.schemas import MONEY_TYPE

ACTIVITY_COLUMNS = ["sku", "month", "orders", "revenue", "is_active"]


def in_analysis_year(transactions: DataFrame,
                     config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines dated inside the analysis year (a range filter the Parquet
    reader can use)."""
    d = F.col("order_date")
    return transactions.where((d >= F.lit(config.year_start)) & (d < F.lit(config.year_end)))


def monthly_sku_sales_full(transactions: DataFrame,
                           config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines, units and revenue per product and month with sales."""
    year = in_analysis_year(transactions, config)
    return year.groupBy("sku", month_label(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders_that_month"),
        F.sum("quantity").cast("bigint").alias("units_that_month"),
        F.sum("line_revenue").cast(MONEY_TYPE).alias("revenue_that_month"),
    )


def monthly_sku_sales(transactions: DataFrame, n: int = 30,
                      config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first ``n`` product-month totals by product, then month."""
    return (monthly_sku_sales_full(transactions, config)
            .orderBy("sku", "order_month").limit(n))


def monthly_profile(transactions: DataFrame,
                    config: AnalysisConfig = DEFAULT_CONFIG, key: str = "sku") -> DataFrame:
    """One row per product (or other ``key``) sold in the year: ``o1..o12``
    line counts and ``r1..r12`` revenues (NULL for a month without lines).
    Lines with a NULL key are left out.

    Lines are first reduced to one row per key and month (two aggregates
    per line, combined map-side); only those rows, at most twelve per
    key, are pivoted into the monthly columns.
    """
    year = in_analysis_year(transactions, config).where(F.col(key).isNotNull())
    per_month = year.groupBy(key, F.month("order_date").alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("line_revenue").alias("_r"))
    month = F.col("_m")
    aggs = []
    for m in range(1, 13):
        aggs.append(F.coalesce(F.max(F.when(month == m, F.col("_n"))), F.lit(0))
                    .cast("bigint").alias(f"o{m}"))
    for m in range(1, 13):
        aggs.append(F.max(F.when(month == m, F.col("_r"))).alias(f"r{m}"))
    return per_month.groupBy(key).agg(*aggs)


def grid_from_profile(profile: DataFrame,
                      config: AnalysisConfig = DEFAULT_CONFIG, key: str = "sku") -> DataFrame:
    """Expand monthly profiles into twelve zero-filled grid rows each."""
    zero = F.lit(Decimal("0.00")).cast(MONEY_TYPE)
    cells = F.array(*[
        F.struct(
            F.lit(config.month_label(m)).alias("month"),
            F.col(f"o{m}").cast("bigint").alias("orders"),
            F.coalesce(F.col(f"r{m}").cast(MONEY_TYPE), zero).alias("revenue"),
        )
        for m in range(1, 13)
    ])
    return (profile.select(key, F.inline(cells))
            .withColumn("is_active", (F.col("orders") > 0).cast("int")))


def sku_activity(transactions: DataFrame,
                 config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every product sold in the analysis year by its twelve months."""
    return grid_from_profile(monthly_profile(transactions, config), config)


def activity_row_count(activity: DataFrame) -> DataFrame:
    return activity.agg(F.count(F.lit(1)).alias("total_rows"))


def activity_lookup(activity: DataFrame, skus=None,
                    config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Timelines of chosen products (exact match on the normalised code)."""
    wanted = list(config.lookup_skus if skus is None else skus)
    return (activity.where(F.col("sku").isin(wanted))
            .select(*ACTIVITY_COLUMNS).orderBy("sku", "month"))


def activity_split(activity: DataFrame) -> DataFrame:
    """Count and share of active and inactive cells."""
    counts = activity.groupBy("is_active").agg(F.count(F.lit(1)).alias("row_count"))
    return share_of_total(counts, "row_count", "pct")
