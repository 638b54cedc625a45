"""Normalisation and arithmetic expressions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation. Ratios are rounded half up exactly, with
integer division on the unscaled values, so a result never depends on
floating-point representation or on how many rows fed the aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sale date is the text before the first space, read as
# month/day/two-digit-year (one or two digits for month and day).
SALE_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
SALE_DATE_FORMAT = "M/d/yy"

_MICROS_PER_DAY = 86_400_000_000
HASH = ["_hash_a", "_hash_b"]


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing space characters (tabs stay)."""
    return F.trim(c)


def normalize_sku(c: Column) -> Column:
    """Product code as reported: trimmed and upper-cased."""
    return F.upper(F.trim(c))


def normalize_order_date(c: Column) -> Column:
    """Calendar date of an invoice date text such as ``3/21/10 12:04``.

    Leading and trailing spaces are removed and the time of day dropped.
    Two-digit years mean 20YY. Text of another shape, an impossible day
    or NULL gives NULL.
    """
    head = F.substring_index(F.trim(c), " ", 1)
    return F.when(F.regexp_like(head, F.lit(SALE_DATE_TEXT)),
                  F.try_to_date(head, SALE_DATE_FORMAT))


def month_label(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def year_label(d: Column) -> Column:
    return F.date_format(d, "yyyy")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def row_hash(columns: list[str]) -> list[Column]:
    """128 bits that stand for the values of ``columns``, as the two columns ``HASH``.
    Rows that differ have different ones, but for a chance of about 1 in 10**20 among
    billions of rows. NULLs equal each other."""
    # The hash passes over NULLs, so their places go first.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(name) for seed, name in enumerate(HASH)]


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def exact_round_ratio(num: Column, den: Column, places: int = 1,
                      scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` rounded half away from zero.

    ``num`` and ``den`` are integers or decimals. The quotient is formed by
    integer division on exact values and returned as a double; NULL when
    ``den`` is 0 or either side is NULL.
    """
    factor = scale * 10 ** places
    n = num * F.lit(factor)
    units = _div(F.abs(n) * 2 + F.abs(den), F.abs(den) * 2)
    sign = F.when((n < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (units * sign).cast("double") / F.lit(float(10 ** places))
    return F.when(den != 0, value)


def pct(part: Column, whole: Column, places: int = 1) -> Column:
    """Percentage ``100 * part / whole`` rounded half up to ``places``."""
    return exact_round_ratio(part, whole, places=places, scale=100)


def share_of_total(grouped: DataFrame, count_col: str, out_col: str,
                   places: int = 1) -> DataFrame:
    """Add each group's percentage share of the column total.

    For reports over a handful of label groups (statuses, flags, the
    active bit): the window spans the already-aggregated rows only.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(out_col, pct(F.col(count_col), total, places))
