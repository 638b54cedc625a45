"""Approximate answers for quick checks at scale.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``): a few
  kilobytes of state per group, merged map-side, whatever the number of
  distinct values.
- Quantiles use Spark's mergeable quantile summaries
  (``percentile_approx``) with a rank error of ``1 / accuracy``.
- Heavy hitters use Misra-Gries summaries: each task folds its lines,
  one Arrow batch at a time, into at most ``counters`` per-product
  counters; the per-task summaries are then merged with the
  mergeable-summary rule (add the counters, subtract the
  ``counters + 1``-th largest, drop what is not positive). Every estimate
  is at most ``N / (counters + 1)`` below the true count, and memory per
  task never exceeds one batch plus the summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.functions.expressions import month_label
from skupulse.functions.tasks import misra_gries_summary
from skupulse.session import shared_dir

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Counters per Misra-Gries summary: estimates are within N / 2001 lines.
HEAVY_HITTER_COUNTERS = 2_000
# Report products whose estimated share is at least this percent; with
# the error bound above, every product at 0.5% or more is reported and
# none under 0.25%.
HEAVY_HITTER_REPORT_PCT = 0.375

_SUMMARY_SCHEMA = "item string, count long, is_total boolean"


def approx_distinct_entities(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return transactions.agg(
        F.approx_count_distinct("sku", rsd).cast("double").alias("total_skus"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("total_customers"))


def approx_monthly_distinct(transactions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact lines and estimated distinct products, customers and invoices
    per sale month (lines without a date are left out)."""
    dated = (transactions.where(F.col("order_date").isNotNull())
             .withColumn("order_month", month_label(F.col("order_date"))))
    return (dated.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("sku", rsd).cast("double").alias("skus"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("invoices"))
        .orderBy("order_month"))


def heavy_hitters(df: DataFrame, column: str, counters: int = HEAVY_HITTER_COUNTERS,
                  report_pct: float = HEAVY_HITTER_REPORT_PCT) -> DataFrame:
    """Values of ``column`` holding at least ``report_pct`` percent of the
    non-NULL rows by estimate, with estimated count and share.

    One pass: each task emits its summary and its row count; the merge
    works on at most ``counters`` rows per task.
    """
    summaries = (df.select(F.col(column).cast("string").alias("item"))
                 .mapInPandas(misra_gries_summary(counters), _SUMMARY_SCHEMA))
    # Per-task totals and summaries merged in one aggregation; the total
    # is the row with is_total set.
    # A checkpoint keeps them, so the lines are read once for all that follows.
    shared_dir(df.sparkSession)
    merged = summaries.groupBy("is_total", "item").agg(F.sum("count").alias("count")).checkpoint()
    n = merged.where(F.col("is_total")).select("count").scalar()
    combined = merged.where(~F.col("is_total"))
    # The (counters + 1)-th largest combined counter, 0 when there are fewer.
    ranked = combined.orderBy(F.desc("count")).limit(counters + 1)
    cut = ranked.agg(F.when(F.count(F.lit(1)) > counters, F.min("count"))
                     .otherwise(F.lit(0))).scalar()
    estimates = combined.select(F.col("item").alias(column),
                                (F.col("count") - cut).cast("double").alias("estimated_lines"))
    return (estimates.where(F.col("estimated_lines") * 100 >= n * report_pct)
            .select(column, "estimated_lines",
                    (F.col("estimated_lines") * 100 / n).alias("share_pct"))
            .orderBy(F.desc("estimated_lines"), F.asc(column)))


def approx_top_skus(transactions: DataFrame, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    return heavy_hitters(transactions, "sku", counters)


def approx_price_quantiles(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines and unit-price quartiles per price tier.

    Lines are counted per product and price before anything is joined, so
    a best seller is a few rows. Per tier, the counts of its distinct prices
    add up to ranks, and a quartile is the first price to reach its rank.
    """
    counted = (transactions.groupBy("sku", F.col("unit_price").cast("double").alias("price"))
               .agg(F.count(F.lit(1)).alias("lines")))
    prices = (counted.join(catalog.select("sku", "price_tier"), "sku")
              .groupBy("price_tier", "price").agg(F.sum("lines").alias("lines")))
    tier = Window.partitionBy("price_tier")
    ranked = prices.select(
        "price_tier", "price", "lines", F.sum("lines").over(tier).alias("total"),
        F.sum("lines").over(tier.orderBy("price")).alias("rank"))

    def quartile(share: float) -> Column:
        return F.min(F.when(F.col("rank") >= F.col("total") * share, F.col("price")))

    return (ranked.groupBy("price_tier")
            .agg(F.sum("lines").alias("lines"), quartile(0.25).alias("p25"),
                 quartile(0.5).alias("p50"), quartile(0.75).alias("p75"))
            .orderBy("price_tier"))
