"""Rules for binning measurements and customers into business categories."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, as_column

Label = str | int


@dataclass(frozen=True)
class Bands:
    """Labels a value by the first threshold it meets. Null and unmatched values get ``otherwise``."""

    meets: Callable[[Column, float], Column]
    thresholds: Mapping[float, Label]
    otherwise: Label

    @property
    def labels(self) -> tuple[Label, ...]:
        """All labels in threshold order, followed by the default."""
        return (*self.thresholds.values(), self.otherwise)

    def relabelled(self, *labels: Label) -> Bands:
        """Return a copy with the same thresholds and new labels."""
        return Bands(
            self.meets, dict(zip(self.thresholds, labels[:-1], strict=True)), labels[-1]
        )

    def __call__(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        first_branch, *other_branches = (
            (self.meets(value, threshold), label)
            for threshold, label in self.thresholds.items()
        )
        case_expr = F.when(*first_branch)
        for branch in other_branches:
            case_expr = case_expr.when(*branch)
        return case_expr.otherwise(self.otherwise)


# Signal strength in dBm.
signal_category = Bands(
    operator.ge, {-80: "Excellent", -90: "Good", -100: "Fair"}, "Poor"
)
signal_range = signal_category.relabelled(
    "Excellent (>-80dBm)",
    "Good (-80 to -90dBm)",
    "Fair (-90 to -100dBm)",
    "Poor (<-100dBm)",
)

# Download speed in Mbit/s.
performance_tier = Bands(operator.ge, {500: "Ultra", 100: "High", 25: "Medium"}, "Low")

# Customer tenure in months.
tenure_segment = Bands(
    operator.le,
    {6: "New (0-6m)", 24: "Growing (7-24m)", 48: "Established (25-48m)"},
    "Loyal (48m+)",
)

# Monthly charges.
revenue_segment = Bands(
    operator.lt, {30: "Low (<$30)", 70: "Mid ($30-70)"}, "High ($70+)"
)

# Cohort churn rate in percent.
churn_risk_tier = Bands(operator.ge, {50: "Critical", 30: "High", 15: "Medium"}, "Low")

# Hour of the day.
daypart = Bands(
    operator.lt,
    {6: "night", 12: "morning", 17: "afternoon", 21: "evening_peak"},
    "night",
)

# Industry benchmarks for the session drop rate, in percent.
EXCELLENT_DROP_RATE_BELOW = 2
PROBLEM_DROP_RATE_ABOVE = 5

# Network types reported by handsets, grouped by generation.
GENERATIONS = {
    "5G": ("5G", "5G NSA", "5G SA"),
    "4G/LTE": ("4G", "LTE"),
    "3G": ("3G",),
}
NETWORK_TYPES = tuple(
    network_type for types in GENERATIONS.values() for network_type in types
)


def generation(network_type: ColumnOrName) -> Column:
    """Map a network type to its generation, ignoring case. Unknown types are returned unchanged."""
    normalized_type = F.upper(network_type)
    generation_exprs = (
        F.when(normalized_type.isin(*types), name)
        for name, types in GENERATIONS.items()
    )
    return F.coalesce(*generation_exprs, network_type)


def drop_rate_grade(drop_rate_pct: ColumnOrName) -> Column:
    """Grade a drop rate against industry benchmarks."""
    rate = as_column(drop_rate_pct)
    return (
        F.when(rate < EXCELLENT_DROP_RATE_BELOW, "excellent")
        .when(rate <= PROBLEM_DROP_RATE_ABOVE, "acceptable")
        .when(rate.isNotNull(), "poor")
        .otherwise("unknown")
    )
