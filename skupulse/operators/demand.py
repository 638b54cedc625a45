"""Weeks in which a product's sales moved to a new level.

Lines are counted per product and week, and each product's weeks become one row.
The best split into levels is found by dynamic programming for many products at
once, inside tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skupulse.functions.tasks import find_breaks

FIRST_WEEK, WEEKS = dt.date(2009, 11, 30), 53


def sku_demand_breaks(transactions: DataFrame, least_weeks: int = 4,
                      first_week: dt.date = FIRST_WEEK, weeks: int = WEEKS) -> DataFrame:
    """One row for each product and Monday on which a new level begins, with the
    mean weekly lines of the levels on both sides.

    A split's cost is the squared distance of all weeks from their level's mean,
    plus for each break twice ln(``weeks``) times half the mean squared change
    from week to week. Levels last ``least_weeks`` or more. Of equal costs (within
    a billionth) fewer breaks win, then earlier ones. Lines without a date or
    outside the weeks are left out; products without a break have no row.
    """
    week = F.floor(F.datediff("order_date", F.lit(first_week)) / 7).cast("int")
    counts = (transactions.select("sku", week.alias("week")).where((F.col("week") >= 0) & (F.col("week") < weeks))
              .groupBy("sku", "week").agg(F.count(F.lit(1)).alias("n")))
    series = counts.groupBy("sku").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("n")).select(
        "sku", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)),
                           lambda i: F.coalesce(F.try_element_at("n", i), F.lit(0))).alias("lines"))
    breaks = series.mapInPandas(find_breaks(least_weeks), "sku string, week int, level_before double, level_after double")
    return breaks.select("sku", F.date_add(F.lit(first_week), F.col("week") * 7).alias("break_week"),
                         "level_before", "level_after")
