"""Fourth-quarter trend flags and the watchlist reports.

The trend reads the last three months of each product's grid row set:
``high_risk`` when sales stop after the first of them, ``declining``
when the line counts fall strictly month over month, else ``stable``.
Stable products stay in the table so shares are taken over all of the
year's products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import (
    DEFAULT_CONFIG,
    RISK_DECLINING,
    RISK_HIGH,
    RISK_STABLE,
    AnalysisConfig,
)
from skupulse.functions.expressions import pct, share_of_total
from skupulse.schemas import MONEY_TYPE

AT_RISK_COLUMNS = ["sku", "oct_orders", "nov_orders", "dec_orders", "risk_flag"]
FLAGGED = (RISK_HIGH, RISK_DECLINING)


def risk_flag(first: Column, second: Column, third: Column) -> Column:
    return (F.when((first > 0) & (second == 0) & (third == 0), F.lit(RISK_HIGH))
            .when((first > second) & (second > third), F.lit(RISK_DECLINING))
            .otherwise(F.lit(RISK_STABLE)))


def quarter_profile(activity: DataFrame,
                    config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product: line counts of the three risk months, their revenue
    and the trend flag."""
    labels = [config.month_label(m) for m in config.risk_months]
    month = F.col("month")
    zero = F.lit(0).cast("bigint")

    def orders_in(label: str) -> Column:
        return F.sum(F.when(month == label, F.col("orders")).otherwise(zero))

    profile = activity.groupBy("sku").agg(
        orders_in(labels[0]).alias("oct_orders"),
        orders_in(labels[1]).alias("nov_orders"),
        orders_in(labels[2]).alias("dec_orders"),
        F.sum(F.when(month.isin(labels), F.col("revenue"))).alias("q4_revenue"),
    )
    return profile.withColumn(
        "risk_flag", risk_flag(F.col("oct_orders"), F.col("nov_orders"), F.col("dec_orders")))


def at_risk_skus(activity: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every product of the grid with its fourth-quarter counts and flag."""
    profile = quarter_profile(activity, config)
    return profile.select(
        "sku", F.col("oct_orders").cast("bigint"), F.col("nov_orders").cast("bigint"),
        F.col("dec_orders").cast("bigint"), "risk_flag")


def risk_summary(at_risk: DataFrame) -> DataFrame:
    counts = at_risk.groupBy("risk_flag").agg(F.count(F.lit(1)).alias("sku_count"))
    return (share_of_total(counts, "sku_count", "pct_of_catalog")
            .orderBy(F.desc("sku_count"), F.asc("risk_flag")))


def risk_watchlist(at_risk: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flagged products with name, tier, quarter counts and lifetime revenue."""
    flagged = at_risk.where(F.col("risk_flag").isin(*FLAGGED))
    joined = flagged.join(
        catalog.select("sku", "product_name", "price_tier", "total_revenue"), "sku", "inner")
    return (joined.select(
        "risk_flag", "sku", "product_name", "price_tier", "oct_orders", "nov_orders",
        "dec_orders", F.round("total_revenue", 2).cast(MONEY_TYPE).alias("lifetime_revenue"))
        .orderBy(F.asc("risk_flag"), F.desc("lifetime_revenue"), F.asc("sku")))


def risk_by_price_tier(at_risk: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flagged products per tier; tiers with only stable products show 0."""
    joined = at_risk.join(catalog.select("sku", "price_tier"), "sku", "inner")
    flag = F.col("risk_flag")
    return (joined.groupBy("price_tier").agg(
        F.count_if(flag == RISK_HIGH).alias("high_risk_skus"),
        F.count_if(flag == RISK_DECLINING).alias("declining_skus"),
        F.count_if(flag.isin(*FLAGGED)).alias("total_at_risk"),
    ).orderBy("price_tier"))


def at_risk_revenue_exposure(activity: DataFrame, catalog: DataFrame,
                             config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lifetime and fourth-quarter revenue of the products under each flag."""
    profile = quarter_profile(activity, config)
    joined = profile.join(catalog.select("sku", "total_revenue"), "sku", "left")
    per_flag = joined.groupBy("risk_flag").agg(
        F.count(F.lit(1)).alias("skus"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY_TYPE).alias("lifetime_revenue"),
        F.coalesce(F.sum("q4_revenue"), F.lit(0)).cast(MONEY_TYPE).alias("q4_revenue"),
    )
    total = F.sum("lifetime_revenue").over(Window.partitionBy())
    return (per_flag
            .withColumn("pct_of_lifetime_revenue", pct(F.col("lifetime_revenue"), total))
            .orderBy("risk_flag"))
