"""Composite scores, computed exactly and rounded to two places. Nulls propagate unless noted otherwise."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, as_column
from cellmart.functions.bands import Bands
from cellmart.functions.exact import SCALE_FACTOR, to_fixed_point, quotient

# Physically plausible signal strength range, in dBm.
WEAKEST_SIGNAL_DBM = -140
STRONGEST_SIGNAL_DBM = -40

# Factors that increase the churn risk score.
MONTH_TO_MONTH = "Month-to-month"
FIBER = "Fiber optic"
HIGH_MONTHLY_CHARGES = 70
_tenure_points = Bands(operator.le, {6: 30, 12: 20}, 5)


def signal_score(strength_dbm: ColumnOrName) -> Column:
    """Normalize signal strength to a scale from 0 (weakest) to 100 (strongest)."""
    return quotient(to_fixed_point(strength_dbm) - WEAKEST_SIGNAL_DBM * SCALE_FACTOR)


def network_quality_index(
    latency_ms: ColumnOrName, download_mbps: ColumnOrName, jitter_ms: ColumnOrName
) -> Column:
    """Compute session quality as 0.3 (100 - latency) + 0.04 download + 0.3 (10 - jitter), unclamped."""
    weighted_sum = (
        30 * (100 * SCALE_FACTOR - to_fixed_point(latency_ms))
        + 4 * to_fixed_point(download_mbps)
        + 30 * (10 * SCALE_FACTOR - to_fixed_point(jitter_ms))
    )
    return quotient(weighted_sum, 100)


def network_health_score(
    latency_ms: ColumnOrName,
    download_mbps: ColumnOrName,
    drop_rate_pct: ColumnOrName,
    quality_index: ColumnOrName,
) -> Column:
    """Compute hourly health as 0.25 (100 - latency) + 0.035 download + 0.2 (100 - 10 drop rate) + 0.2 quality."""
    weighted_sum = (
        250 * (100 * SCALE_FACTOR - to_fixed_point(latency_ms))
        + 35 * to_fixed_point(download_mbps)
        + 200 * (100 * SCALE_FACTOR - 10 * to_fixed_point(drop_rate_pct))
        + 200 * to_fixed_point(quality_index)
    )
    return quotient(weighted_sum, 1000)


def lifetime_value(
    monthly_charges: ColumnOrName, tenure_months: ColumnOrName
) -> Column:
    """Compute customer lifetime value to date as current monthly charges times tenure."""
    return quotient(to_fixed_point(monthly_charges) * as_column(tenure_months))


def churn_risk_score(
    contract_type: ColumnOrName,
    tenure_months: ColumnOrName,
    monthly_charges: ColumnOrName,
    internet_service: ColumnOrName,
) -> Column:
    """Score churn risk from 25 to 100, adding points for a monthly contract, short tenure, high charges and fiber.

    A null input gets the minimum points for that factor, so the score is never null.
    """
    points = (
        F.when(as_column(contract_type) == MONTH_TO_MONTH, 40).otherwise(10)
        + _tenure_points(tenure_months)
        + F.when(as_column(monthly_charges) > HIGH_MONTHLY_CHARGES, 20).otherwise(10)
        + F.when(as_column(internet_service) == FIBER, 10).otherwise(0)
    )
    return points.cast("double")
