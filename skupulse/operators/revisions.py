"""How late lines move a published retention rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, AnalysisConfig
from skupulse.functions.expressions import normalize_order_date, normalize_sku, pct
from skupulse.operators.cleaning import keep_condition, with_admin_flag

# Closings are numbered like their months; this number stands for all lines.
FINAL = 13


def month_closings(year: int) -> list[dt.datetime]:
    """When each month of the year closes: at the start (UTC) of the second day after it."""
    return [dt.datetime(year + m // 12, m % 12 + 1, 2, tzinfo=dt.timezone.utc) for m in range(1, 13)]


def retention_revisions(raw: DataFrame, admin_codes: DataFrame,
                        config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Retained and churned products and the retention rate of each month, as known at
    its own closing and every later one of the year, beside the rate of all lines.

    Retention only asks whether a product sold in a month and in the next. So each
    product-month keeps the first closing that knows a sale, pairs of neighbouring
    months are counted by these two numbers, and all reports follow from the few
    counts; no report rereads the lines. Lines without a load time count in the last
    rate only.
    """
    day = F.col("order_date")
    lines = with_admin_flag(raw, admin_codes).where(keep_condition(config)).select(
        normalize_sku(F.col("stock_code")).alias("sku"), normalize_order_date(F.col("invoice_date")).alias("order_date"),
        "loaded_at").where((day >= F.lit(config.year_start)) & (day < F.lit(config.year_end)))
    missed = [F.when(F.col("loaded_at") < F.lit(closing), 0).otherwise(1) for closing in month_closings(config.analysis_year)]
    known = lines.groupBy("sku", F.month("order_date").alias("m")).agg(F.min("loaded_at").alias("loaded_at")).select(
        "sku", "m", sum(missed, F.lit(1)).alias("known"))
    by_sku = Window.partitionBy("sku").orderBy("m")
    again = F.when(F.lead("m").over(by_sku) == F.col("m") + 1, F.lead("known").over(by_sku))
    pairs = known.select("m", "known", F.coalesce(again, F.lit(FINAL + 1)).alias("again")).groupBy(
        "m", "known", "again").agg(F.count(F.lit(1)).alias("n"))

    cells = pairs.withColumn("closing", F.explode(F.sequence("known", F.lit(FINAL)))).withColumn(
        "month", F.explode(F.sequence(F.lit(1), F.least("closing", F.lit(12)))))
    follows = F.col("month") == F.col("m") + 1
    sold_again = F.col("again") <= F.col("closing")
    reports = cells.groupBy("closing", "month").agg(
        F.sum(F.when(follows & sold_again, F.col("n")).otherwise(0)).alias("retained"),
        F.sum(F.when(follows & ~sold_again, F.col("n")).otherwise(0)).alias("churned")).withColumn(
        "retention_rate_pct", pct(F.col("retained"), F.col("retained") + F.col("churned")))
    final = F.max(F.when(F.col("closing") == FINAL, F.col("retention_rate_pct"))).over(Window.partitionBy("month"))
    labels = F.array(*map(F.lit, config.month_labels))
    return reports.withColumn("final_rate_pct", final).where(F.col("closing") < FINAL).select(
        F.get(labels, F.col("closing") - 1).alias("closing_month"), F.get(labels, F.col("month") - 1).alias("month"),
        "retained", "churned", "retention_rate_pct", "final_rate_pct")
