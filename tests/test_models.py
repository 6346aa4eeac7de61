"""Tests for the ML models: accuracy on held-out rows and no label leakage."""

from __future__ import annotations

import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cellmart.operators import logistic
from cellmart.plans import models, silver
from cellmart.queries import insights
from cellmart.queries.exports import Exports
from cellmart.sources.feeds import NETWORK_SESSIONS, SUBSCRIBERS
from tests.support.compare import roc_auc, collect_sorted_values
from tests.support.rows import NOON, frame, minutes_after_noon, session, subscriber


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    """Sample data at two scale factors. The larger has rare labels and weak regularisation, so a solver can diverge."""
    return str(data_root / request.param)


def assert_discrimination_and_calibration(rows):
    labels, probabilities, baseline_scores = zip(*rows, strict=True)
    assert roc_auc(probabilities, labels) >= roc_auc(baseline_scores, labels) - 0.01
    assert fmean(probabilities) == pytest.approx(fmean(labels), abs=0.02)


def test_churn_model_matches_heuristic_baseline_on_held_out_rows(spark, folder):
    scored_df = insights.churn_model(spark, folder)
    assert_discrimination_and_calibration(
        collect_sorted_values(
            scored_df, "churn", "churn_probability", "churn_risk_score"
        )
    )


def test_drop_model_matches_signal_strength_baseline_after_cutoff(spark, folder):
    strengths = collect_sorted_values(
        Exports(spark, folder).sessions, *silver.SESSIONS.key, "signal_strength_dbm"
    )
    baseline_by_key = {
        tuple(key): -math.inf if strength is None else -strength
        for *key, strength in strengths
    }
    scored_df = insights.drop_risk_model(spark, folder).filter(
        "dropped_connection IS NOT NULL"
    )
    rows = collect_sorted_values(
        scored_df, "dropped_connection", "drop_probability", *silver.SESSIONS.key
    )
    assert_discrimination_and_calibration(
        [(*row[:2], baseline_by_key[row[2:]]) for row in rows]
    )


def test_customer_label_does_not_leak_into_own_prediction(spark):
    raw_rows = [
        subscriber(
            f"C{n}", tenure_months=n % 40, churn="Yes" if n % 40 < n % 17 else "No"
        )
        for n in range(200)
    ]
    customers_df = silver.CUSTOMERS.clean(frame(spark, SUBSCRIBERS, raw_rows))
    flipped_df = customers_df.withColumn(
        "churn", F.col("churn") != (F.col("customer_id") == "C7")
    )
    before, after = (
        dict(
            collect_sorted_values(
                models.churn_probabilities(df), "customer_id", "churn_probability"
            )
        )
        for df in (customers_df, flipped_df)
    )
    assert after["C7"] == pytest.approx(before["C7"], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-3)


def test_model_learns_rarest_of_many_category_levels(spark):
    levels_df = spark.range(2_050).select(F.floor(F.col("id") / 100).alias("level"))
    train_df = levels_df.withColumn("outcome", F.col("level") == 20)
    features = logistic.Features(numbers={}, categories={"level": F.col("level")})
    scored_df = logistic.train_and_score(
        train_df, train_df.distinct(), features, "outcome", "chance"
    )
    *common, rarest = (
        probability
        for _, probability in collect_sorted_values(scored_df, "level", "chance")
    )
    assert max(common) < 0.05 and rarest > 0.5


def test_labels_at_or_after_cutoff_do_not_leak_into_predictions(spark):
    def predict_drop_probabilities(holdout_label):
        train_rows = [
            session(
                minutes_after_noon(-n),
                signal_strength_dbm=-60.0 - n,
                dropped_connection=str(n > 30 + n % 7),
            )
            for n in range(1, 60)
        ]
        holdout_rows = [
            session(
                minutes_after_noon(0),
                signal_strength_dbm=-65.0,
                dropped_connection=holdout_label,
            ),
            session(
                minutes_after_noon(1),
                signal_strength_dbm=-115.0,
                dropped_connection=holdout_label,
            ),
            session(
                minutes_after_noon(2),
                signal_strength_dbm=None,
                network_type="6G",
                congestion_level=None,
            ),
        ]
        scored_df = models.drop_probabilities(
            silver.SESSIONS.clean(
                frame(spark, NETWORK_SESSIONS, train_rows + holdout_rows)
            ),
            NOON,
        )
        return [
            probability
            for _, probability in collect_sorted_values(
                scored_df, "event_timestamp", "drop_probability"
            )
        ]

    strong, weak, unknown = predict_drop_probabilities("True")
    assert 0 < strong < unknown < weak < 1
    assert predict_drop_probabilities("False") == pytest.approx(
        [strong, weak, unknown], abs=1e-9
    )


@pytest.mark.parametrize("label", ["Yes", "No"])
def test_single_class_training_data_yields_probabilities(spark, label):
    customers_df = silver.CUSTOMERS.clean(
        frame(spark, SUBSCRIBERS, [subscriber(f"C{n}", churn=label) for n in range(50)])
    )
    probabilities = collect_sorted_values(
        models.churn_probabilities(customers_df), "churn_probability"
    )
    assert probabilities == pytest.approx([float(label == "Yes")] * 50, abs=0.05)
