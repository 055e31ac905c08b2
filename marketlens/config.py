"""Model parameters with the defaults the revenue model uses."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Segment labels of the median split (revenue x margin), in the order high/high,
# high/low, low/high, low/low.
STAR = "Star (High Rev, High Margin)"
RISK = "Risk (High Rev, Low Margin)"
GROWTH = "Growth (Low Rev, High Margin)"
EXIT = "Exit (Low Rev, Low Margin)"

# Standing action per segment.
SEGMENT_ACTIONS = {
    STAR: "Protect and grow",
    RISK: "Renegotiate immediately",
    GROWTH: "Scale up",
    EXIT: "Review or remove",
}

# Lateness buckets over signed delay days; labels use an en dash (U+2013).
ON_TIME = "On Time"
LATE_1_3 = "1–3 Days Late"
LATE_4_7 = "4–7 Days Late"
LATE_7_PLUS = "7+ Days Late"

# Recommended action per risk category.
RISK_ACTIONS = {
    "Critical": "EXIT or immediate renegotiation",
    "High": "Urgent margin review within 30 days",
    "Medium": "Quarterly business review",
}
DEFAULT_RISK_ACTION = "Standard monitoring"


@dataclass(frozen=True)
class ModelConfig:
    """Constants of the revenue model. Money rates are exact decimals."""

    cogs_rate: Decimal = Decimal("0.70")
    churn_factor: Decimal = Decimal("0.05")
    # Regional risk level: mean delay days strictly above each bound.
    delay_level_bounds: tuple = ((7, "CRITICAL"), (3, "HIGH"), (0, "MEDIUM"))
    delay_level_default: str = "LOW"
    # Lateness bucket upper bounds (inclusive), in days.
    bucket_bounds: tuple = ((0, ON_TIME), (3, LATE_1_3), (7, LATE_4_7))
    bucket_default: str = LATE_7_PLUS
    # Coefficient-of-variation rating: strictly below each bound.
    stability_bounds: tuple = ((0.3, "Stable"), (0.6, "Moderate"))
    stability_default: str = "Volatile"
    # Risk score weights (margin, delay, concentration) and category floors.
    risk_weights: tuple = (Decimal("0.40"), Decimal("0.35"), Decimal("0.25"))
    risk_bounds: tuple = ((70, "Critical"), (50, "High"), (30, "Medium"))
    risk_default: str = "Low"
    rolling_window: int = 3
    report_size: int = 100
    top_sellers: int = 10
    priority_size: int = 20
    min_orders: int = 1
    # Buckets used by the distributed global ordering (ranks, running sums, medians).
    order_buckets: int = 32


DEFAULT = ModelConfig()
