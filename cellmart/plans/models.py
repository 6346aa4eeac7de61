"""Logistic regression models fitted to observed outcomes, complementing the heuristic scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import bands, alias_columns, scores
from cellmart.operators import logistic
from cellmart.plans.silver import SESSIONS


def _discretize_feature(
    col_name: str, low: float, center: float, high: float, step: float
) -> Column:
    """Clip a feature, center it and round to whole steps. Nulls are preserved and modeled as the center value."""
    value = F.col(col_name)
    return F.rint(
        (F.when(value < low, low).when(value > high, high).otherwise(value) - center)
        / step
    )


def _risk_factors() -> dict[str, Column]:
    tenure = F.col("tenure_months")
    return {
        "month_to_month": F.col("contract_type") == scores.MONTH_TO_MONTH,
        "tenure_to_6": tenure <= 6,
        "tenure_7_to_12": tenure.between(7, 12),
        "charges_over_70": F.col("monthly_charges") > scores.HIGH_MONTHLY_CHARGES,
        "fiber": F.col("internet_service") == scores.FIBER,
    }


def refit_risk_score(customers: DataFrame) -> DataFrame:
    """Estimate the odds ratio of each factor in the churn risk score from observed churn."""
    coefficients = logistic.fit_indicators(
        customers, {"intercept": F.lit(True), **_risk_factors()}, "churn"
    )
    return coefficients.select(
        "term", *alias_columns(customers="rows", odds_ratio=F.exp("weight"))
    )


def churn_probabilities(customers: DataFrame) -> DataFrame:
    """Predict each customer's churn probability out of fold, using a model trained only on other customers."""
    flag_columns = (
        "senior_citizen",
        "tech_support",
        "online_security",
        "paperless_billing",
    )
    features = logistic.Features(
        numbers={
            **_risk_factors(),
            **{name: F.col(name) for name in flag_columns},
            "risk_score": F.col("churn_risk_score"),
            "tenure": _discretize_feature("tenure_months", 0, 30, 96, step=6),
        },
        categories={
            name: F.lower(name) for name in ("contract_type", "payment_method")
        },
    )
    predictions = logistic.score_out_of_fold(
        customers, features, "churn", "customer_id", "churn_probability"
    )
    return predictions.select(
        "customer_id", "churn", "churn_risk_score", "churn_probability"
    )


def drop_probabilities(sessions: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on sessions before ``cutoff`` and predict the drop probability of sessions at or after it."""
    is_valid_signal = F.col("signal_strength_dbm").between(
        scores.WEAKEST_SIGNAL_DBM, scores.STRONGEST_SIGNAL_DBM
    )
    features = logistic.Features(
        numbers={
            "signal": F.when(
                is_valid_signal,
                _discretize_feature("signal_strength_dbm", -130, -90, -50, step=2),
            ),
            "signal_unknown": ~is_valid_signal.eqNullSafe(True),
            "handovers": _discretize_feature("handover_count", 0, 1, 8, step=1),
        },
        categories={
            "generation": bands.generation("network_type"),
            "congestion": F.col("congestion_level"),
        },
    )
    is_train = F.col("event_timestamp") < F.lit(cutoff)
    predictions = logistic.train_and_score(
        sessions.filter(is_train),
        sessions.filter(~is_train),
        features,
        "dropped_connection",
        "drop_probability",
    )
    return predictions.select(*SESSIONS.key, "dropped_connection", "drop_probability")
