"""Lifecycle status of each product-month and the reports built on it.

A status compares a month's activity flag with the flags one to three
grid months before it, read with ``lag`` over a window partitioned by
product. Every product has exactly twelve rows, so window partitions
are small and never skewed. Reports that join the catalog first reduce
the status rows to one row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import (
    DEFAULT_CONFIG,
    STATUS_CHURNED,
    STATUS_DORMANT,
    STATUS_NEW,
    STATUS_OTHER,
    STATUS_REACTIVATED,
    STATUS_RETAINED,
    AnalysisConfig,
)
from skupulse.functions.expressions import exact_round_ratio, pct, share_of_total
from skupulse.operators.activity import ACTIVITY_COLUMNS, grid_from_profile, monthly_profile

CHURN_COLUMNS = ACTIVITY_COLUMNS + ["was_active_last_month", "was_active_2mo_ago",
                                    "sku_status"]


def lifecycle_status(active: Column, lags: list[Column]) -> Column:
    """Status from this month's flag and the flags 1..k months before.

    First match wins: active after an active month is retained; active
    after a silent month but with a sale 2..k months back is reactivated;
    any other active month is new; a silent month after an active one is
    churned; two silent months are dormant.
    """
    last = lags[0]
    earlier = F.lit(False)
    for flag in lags[1:]:
        earlier = earlier | (flag == 1)
    return (F.when((active == 1) & (last == 1), F.lit(STATUS_RETAINED))
            .when((active == 1) & (last == 0) & earlier, F.lit(STATUS_REACTIVATED))
            .when(active == 1, F.lit(STATUS_NEW))
            .when((active == 0) & (last == 1), F.lit(STATUS_CHURNED))
            .when((active == 0) & (last == 0), F.lit(STATUS_DORMANT))
            .otherwise(F.lit(STATUS_OTHER)))


def sku_churn(activity: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG,
              key: str = "sku") -> DataFrame:
    """The grid with last month's and two months' earlier flags and the
    lifecycle status. Months before the grid count as inactive. ``key``
    names the grid's entity column (products by default)."""
    w = Window.partitionBy(key).orderBy("month")
    lags = [F.lag("is_active", k, 0).over(w) for k in range(1, config.lookback_months + 1)]
    return activity.select(
        key, *ACTIVITY_COLUMNS[1:],
        lags[0].cast("int").alias("was_active_last_month"),
        lags[1].cast("int").alias("was_active_2mo_ago"),
        lifecycle_status(F.col("is_active"), lags).alias("sku_status"),
    )


def status_distribution(churn: DataFrame) -> DataFrame:
    counts = churn.groupBy("sku_status").agg(F.count(F.lit(1)).alias("count"))
    return (share_of_total(counts, "count", "pct")
            .orderBy(F.desc("count"), F.asc("sku_status")))


def _status_count(status: str) -> Column:
    return F.count_if(F.col("sku_status") == status)


def monthly_retention(churn: DataFrame) -> DataFrame:
    """Products per status and month, and the share of last month's active
    products that sold again."""
    per_month = churn.groupBy("month").agg(
        _status_count(STATUS_RETAINED).alias("retained"),
        _status_count(STATUS_CHURNED).alias("churned"),
        _status_count(STATUS_NEW).alias("new_skus"),
        _status_count(STATUS_REACTIVATED).alias("reactivated"),
        _status_count(STATUS_DORMANT).alias("dormant"),
    )
    return (per_month
            .withColumn("retention_rate_pct",
                        pct(F.col("retained"), F.col("retained") + F.col("churned")))
            .orderBy("month"))


def monthly_customer_retention(transactions: DataFrame,
                               config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Buyers per lifecycle status and month of the analysis year, and the
    share of last month's buyers who bought again: the product rules
    applied to customer accounts (anonymous lines are left out)."""
    grid = grid_from_profile(monthly_profile(transactions, config, key="customer_id"),
                             config, key="customer_id")
    report = monthly_retention(sku_churn(grid, config, key="customer_id"))
    return report.withColumnRenamed("new_skus", "new_customers")


def churn_events_per_sku(churn: DataFrame) -> DataFrame:
    """Churned and retained months and grid rows per product."""
    return churn.groupBy("sku").agg(
        _status_count(STATUS_CHURNED).alias("churn_events"),
        _status_count(STATUS_RETAINED).alias("retained_events"),
        F.count(F.lit(1)).alias("grid_rows"),
    )


def churn_by_price_tier(churn: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per tier: products, churn and retention events, churn rate and the
    mean lifespan over the joined product-month rows."""
    per_sku = churn_events_per_sku(churn)
    joined = per_sku.join(catalog.select("sku", "price_tier", "active_lifespan_days"),
                          "sku", "inner")
    lifespan = F.col("active_lifespan_days")
    tiers = joined.groupBy("price_tier").agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.sum("churn_events").alias("churn_events"),
        F.sum("retained_events").alias("retained_events"),
        F.sum(F.col("grid_rows") * lifespan).alias("_lifespan_sum"),
        F.sum(F.when(lifespan.isNotNull(), F.col("grid_rows"))).alias("_lifespan_rows"),
    )
    return (tiers.select(
        "price_tier",
        F.col("total_skus").cast("bigint"),
        F.col("churn_events").cast("bigint"),
        F.col("retained_events").cast("bigint"),
        pct(F.col("churn_events"), F.col("churn_events") + F.col("retained_events"))
        .alias("churn_rate_pct"),
        exact_round_ratio(F.col("_lifespan_sum"), F.col("_lifespan_rows"), places=0)
        .alias("avg_lifespan_days"),
    ).orderBy("price_tier"))
