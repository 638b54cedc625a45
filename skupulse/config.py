"""Analysis settings.

The defaults reproduce the standard churn analysis: calendar year 2010,
a three-month lookback and a fourth-quarter risk window. The admin codes
and price tiers normally come from the ``admin_codes`` and
``price_bands`` tables; the constants below are the same values, used
when those tables are not supplied.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Internal stock codes that book fees, postage or adjustments rather than
# products, in the order the export documentation lists them.
DEFAULT_ADMIN_CODES: tuple[str, ...] = (
    "POST", "D", "M", "DOT", "PADS", "BANK CHARGES", "CRUK", "C2",
)

# Price tiers by mean unit price: (label, inclusive lower, exclusive upper).
DEFAULT_PRICE_BANDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("1_Budget", None, 2.0),
    ("2_Value", 2.0, 5.0),
    ("3_Mid", 5.0, 15.0),
    ("4_Premium", 15.0, 50.0),
    ("5_Luxury", 50.0, None),
)

# Lifecycle labels of a product-month.
STATUS_NEW = "new"
STATUS_RETAINED = "retained"
STATUS_CHURNED = "churned"
STATUS_REACTIVATED = "reactivated"
STATUS_DORMANT = "dormant"
STATUS_OTHER = "other"

# Fourth-quarter trend labels.
RISK_HIGH = "high_risk"
RISK_DECLINING = "declining"
RISK_STABLE = "stable"

# Reasons a raw line is rejected, in the order the rules are checked.
REJECTION_REASONS: tuple[str, ...] = (
    "missing_customer",
    "non_positive_quantity",
    "non_positive_price",
    "admin_code",
    "short_code",
    "missing_description",
    "blank_description",
)

# Products whose timelines the activity lookup shows by default.
DEFAULT_LOOKUP_SKUS: tuple[str, ...] = ("10100", "10105K", "20021")


@dataclass(frozen=True)
class AnalysisConfig:
    """Parameters of one churn analysis.

    ``analysis_year`` fixes the twelve-month grid; ``lookback_months`` is
    how far back a product must have been silent to count as new again;
    ``risk_months`` are the three months whose line counts form the trend.
    """

    analysis_year: int = 2010
    min_code_length: int = 4
    lookback_months: int = 3
    risk_months: tuple[int, int, int] = (10, 11, 12)
    lookup_skus: tuple[str, ...] = field(default=DEFAULT_LOOKUP_SKUS)

    @property
    def year_start(self) -> date:
        return date(self.analysis_year, 1, 1)

    @property
    def year_end(self) -> date:
        """First day after the analysis year (exclusive bound)."""
        return date(self.analysis_year + 1, 1, 1)

    def month_label(self, month: int) -> str:
        return f"{self.analysis_year}-{month:02d}"

    @property
    def month_labels(self) -> list[str]:
        return [self.month_label(m) for m in range(1, 13)]


DEFAULT_CONFIG = AnalysisConfig()
YEAR_KEY = "skupulse.analysis.year"


def session_config(spark) -> AnalysisConfig:
    """The settings of a session: the year in ``skupulse.analysis.year``, if set."""
    year = spark.conf.get(YEAR_KEY, None)
    return AnalysisConfig(analysis_year=int(year)) if year else DEFAULT_CONFIG
