"""Buyers of any date range from one small summary per day.

A day's buyers are kept as a theta sketch: a sample of hashed customer numbers
that unions and intersections work on. Ranges are answered from the stored days
alone, however many sales they stand for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Logarithm of the hashes a sketch keeps: estimates are off by about 0.8%.
SKETCH_SIZE = 14
Range = tuple[dt.date, dt.date]


def daily_buyers(transactions: DataFrame) -> DataFrame:
    """order_date and a sketch of the customers who bought on it."""
    return (transactions.where(F.col("order_date").isNotNull()).groupBy("order_date")
            .agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers")))


def month_pairs(year: int) -> list[tuple[Range, Range]]:
    """Every two calendar months of a year, the earlier one first."""
    starts = [dt.date(year + m // 12, m % 12 + 1, 1) for m in range(13)]
    months = [(a, b - dt.timedelta(1)) for a, b in zip(starts, starts[1:])]
    return list(combinations(months, 2))


def customers_in_ranges(days: DataFrame, pairs: Sequence[tuple[Range, Range]]) -> DataFrame:
    """For each pair of date ranges (first and last day included) the estimated
    buyers of each, of either and of both. ``days`` comes from ``daily_buyers``."""
    spark: SparkSession = days.sparkSession
    asked = spark.createDataFrame([(*a, *b) for a, b in pairs], "from_a date, to_a date, from_b date, to_b date")
    ranges = (asked.select(F.inline(F.array(
                F.struct(F.col("from_a").alias("first"), F.col("to_a").alias("last")),
                F.struct(F.col("from_b").alias("first"), F.col("to_b").alias("last"))))).distinct()
              .withColumn("order_date", F.explode(F.sequence("first", "last"))))
    sketches = (ranges.join(days, "order_date", "left").groupBy("first", "last")
                .agg(F.theta_union_agg("buyers", SKETCH_SIZE).alias("buyers")))
    a, b = (sketches.select(F.col("first").alias(f"from_{x}"), F.col("last").alias(f"to_{x}"),
                            F.col("buyers").alias(x)) for x in "ab")
    count = F.theta_sketch_estimate
    return asked.join(a, ["from_a", "to_a"]).join(b, ["from_b", "to_b"]).select(
        "from_a", "to_a", "from_b", "to_b",
        *[c.cast("double").alias(name) for name, c in (
            ("buyers_a", count("a")), ("buyers_b", count("b")),
            ("buyers_any", count(F.theta_union("a", "b", SKETCH_SIZE))),
            ("buyers_both", count(F.theta_intersection("a", "b"))))])
