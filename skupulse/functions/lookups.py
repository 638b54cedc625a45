"""Applying the lookup tables: admin codes by a join, price bands by a
subquery. Both are read when the report runs, whatever their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOUND_TYPE = "decimal(18,6)"


def admin_code_flag(df: DataFrame, sku: Column, admin_codes: DataFrame,
                    out_col: str = "_is_admin") -> DataFrame:
    """Add a boolean column: is the normalised code an admin code.

    NULL codes get false (they fail the length rule instead).
    """
    keyed = (admin_codes.select(F.col("code").alias("_admin_code"))
             .where(F.col("_admin_code").isNotNull()).distinct())
    joined = df.join(keyed, sku == F.col("_admin_code"), "left")
    return (joined.withColumn(out_col, F.col("_admin_code").isNotNull())
            .drop("_admin_code"))


def with_price_bands(df: DataFrame, price_bands: DataFrame) -> DataFrame:
    """Adds ``_bands``, all price bands from the lowest up, for ``price_tier_column``."""
    lower, upper = (F.col(c).cast(BOUND_TYPE) for c in ("lower_price", "upper_price"))
    bands = price_bands.where(F.col("price_tier").isNotNull()).agg(F.array_sort(F.collect_list(
        F.struct(lower.isNotNull().alias("bounded"), lower.alias("lower"), upper.alias("upper"),
                 "price_tier"))))
    return df.withColumn("_bands", bands.scalar())


def price_tier_column(price_sum: Column, line_count: Column) -> Column:
    """Tier label of a mean price given as an exact sum and a line count, in
    a frame made by ``with_price_bands``.

    A band holds means with ``lower <= mean < upper``; a NULL bound is
    open, and of two bands that fit, the lower one counts. Bounds are
    compared as ``sum >= bound * count``, so the mean is never rounded
    before it is placed.
    """
    fitting = F.filter("_bands", lambda b: (
        (b["lower"].isNull() | (price_sum >= b["lower"] * line_count))
        & (b["upper"].isNull() | (price_sum < b["upper"] * line_count))))
    return F.get(fitting, F.lit(0))["price_tier"]
