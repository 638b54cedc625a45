"""Column expressions shared by the operators."""

from skupulse.functions.expressions import (
    exact_round_ratio,
    month_label,
    normalize_order_date,
    normalize_sku,
    pct,
    share_of_total,
    trim_spaces,
    utc_date,
    year_label,
)
from skupulse.functions.lookups import admin_code_flag, price_tier_column, with_price_bands

__all__ = [
    "admin_code_flag",
    "exact_round_ratio",
    "month_label",
    "normalize_order_date",
    "normalize_sku",
    "pct",
    "price_tier_column",
    "with_price_bands",
    "share_of_total",
    "trim_spaces",
    "utc_date",
    "year_label",
]
