"""Further lifecycle views of the activity grid.

All of these are window computations partitioned by product over its
twelve grid rows, followed by small aggregations. No step needs more
than one product's rows at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import STATUS_CHURNED, STATUS_RETAINED
from skupulse.functions.expressions import pct
from skupulse.schemas import MONEY_TYPE


def _by_sku() -> Window:
    return Window.partitionBy("sku").orderBy("month")


def month_index(label: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label, for month arithmetic."""
    return (F.substring(label, 1, 4).cast("int") * 12
            + F.substring(label, 6, 2).cast("int"))


def status_transition_matrix(churn: DataFrame) -> DataFrame:
    """Products moving from one status to another, per month."""
    moves = churn.select(
        "month",
        F.lag("sku_status", 1).over(_by_sku()).alias("from_status"),
        F.col("sku_status").alias("to_status"))
    return (moves.where(F.col("from_status").isNotNull())
            .groupBy("month", "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("skus"))
            .orderBy("month", "from_status", "to_status"))


def sku_cohort_retention(activity: DataFrame) -> DataFrame:
    """Products grouped by first active month, active share in each later
    month."""
    first_active = F.min(F.when(F.col("is_active") == 1, F.col("month"))).over(
        Window.partitionBy("sku"))
    cells = (activity.select("sku", "month", "is_active", first_active.alias("cohort"))
             .where(F.col("cohort").isNotNull() & (F.col("month") >= F.col("cohort"))))
    per_cell = cells.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("cohort_skus"),
        F.sum("is_active").cast("bigint").alias("active_skus"))
    return per_cell.select(
        "cohort", "month",
        (month_index(F.col("month")) - month_index(F.col("cohort"))).cast("int")
        .alias("months_since"),
        "cohort_skus", "active_skus",
        pct(F.col("active_skus"), F.col("cohort_skus")).alias("pct_active"),
    ).orderBy("cohort", "month")


def sku_activity_streaks(activity: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active months per product.

    Gaps and islands: among active rows, month index minus row number is
    constant within a run.
    """
    active = activity.where(F.col("is_active") == 1)
    run_key = month_index(F.col("month")) - F.row_number().over(_by_sku())
    runs = active.withColumn("_run", run_key)
    return (runs.groupBy("sku", "_run").agg(
        F.min("month").alias("start_month"),
        F.max("month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"))
        .select("sku", "start_month", "end_month", "months", "orders", "revenue")
        .orderBy("sku", "start_month"))


def months_since_last_sale(activity: DataFrame) -> DataFrame:
    """Months since the product's latest active month (0 when active,
    NULL before its first sale of the year)."""
    index = month_index(F.col("month"))
    so_far = _by_sku().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_active = F.max(F.when(F.col("is_active") == 1, index)).over(so_far)
    return (activity.select("sku", "month", "is_active",
                            (index - last_active).cast("int").alias("months_since_sale"))
            .orderBy("sku", "month"))


def monthly_active_skus_by_tier(churn: DataFrame, catalog: DataFrame) -> DataFrame:
    """Active products, their revenue and retained and churned products per
    month and price tier."""
    joined = churn.join(catalog.select("sku", "price_tier"), "sku", "inner")
    status = F.col("sku_status")
    return (joined.groupBy("month", "price_tier").agg(
        F.sum("is_active").cast("bigint").alias("active_skus"),
        F.coalesce(F.sum(F.when(F.col("is_active") == 1, F.col("revenue"))), F.lit(0))
        .cast(MONEY_TYPE).alias("revenue"),
        F.count_if(status == STATUS_RETAINED).alias("retained"),
        F.count_if(status == STATUS_CHURNED).alias("churned"),
    ).orderBy("month", "price_tier"))
