"""Logistic regression on pre-aggregated counts.

Features have low cardinality, so a table of any size is aggregated in one pass to its distinct feature
combinations, each with a count. The optimizer iterates over those, and the fitted model is a plain
column expression that scores rows without a shuffle. Categorical levels are feature-hashed to buckets,
each with its own coefficient, and the ridge penalty shrinks the coefficients of rare levels.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.session import (
    materialize,
    scratch_space,
    run_concurrently,
    create_small_dataframe,
)

_SLOTS = 1 << 12

# L2 regularization strength: half this value times the sum of squared coefficients is added to the total log loss.
# It stabilizes fits on small datasets and rare levels, and its effect diminishes on large datasets.
_RIDGE_PENALTY = 4.0


@dataclass(frozen=True, eq=False)
class Features:
    """Model features. Round ``numbers`` to few distinct values and make 0 neutral, since nulls are imputed as 0."""

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]

    def columns(self) -> dict[str, Column]:
        """Return all features cast to the model's types, with names prefixed to avoid input column collisions."""
        numeric = {
            name: F.coalesce(value.cast("double"), F.lit(0.0))
            for name, value in self.numbers.items()
        }
        categorical = {
            name: value.cast("string") for name, value in self.categories.items()
        }
        return {
            _feature_column_name(name): value
            for name, value in (numeric | categorical).items()
        }

    def slots(self) -> list[Column]:
        """Return the hash bucket of each categorical feature in :meth:`columns`. Null is treated as its own level."""
        return [
            F.pmod(F.hash(F.lit(name), _feature_column_name(name)), _SLOTS)
            for name in self.categories
        ]


def _feature_column_name(name: str) -> str:
    return f"_feature_{name}"


def _count_feature_combinations(
    df: DataFrame, features: Features, label_col: str, fold: Column
) -> DataFrame:
    grouped = df.dropna(subset=label_col).groupBy(
        *alias_columns(
            **features.columns(), fold=fold, label=F.col(label_col).cast("double")
        )
    )
    return materialize(
        grouped.agg(F.count("*").cast("double").alias("weight")), "feature-cells"
    )


def _fit(feature_counts: DataFrame, features: Features) -> Column:
    """Fit the model and return the positive-class probability as an expression over the feature columns."""
    num_rows, positives = feature_counts.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    if not num_rows or positives in (0, num_rows):
        return F.lit(((positives or 0) + 1) / ((num_rows or 0) + 2))

    numeric_cols = [F.col(_feature_column_name(name)) for name in features.numbers]
    buckets = F.array(*features.slots()).cast("array<int>")
    active_buckets = sorted(
        bucket
        for (bucket,) in feature_counts.select(F.explode(buckets)).distinct().collect()
    )
    bucket_counts = F.transform(
        _array_literal(active_buckets, "int"),
        lambda active: F.size(F.filter(buckets, lambda bucket: bucket == active)),
    )
    vectors = array_to_vector(
        F.concat(F.array(*numeric_cols), bucket_counts.cast("array<double>"))
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_RIDGE_PENALTY / num_rows,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        feature_counts.select(vectors.alias("features"), "label", "weight")
    )

    numeric_coefs, categorical_coefs = np.split(
        model.coefficients.toArray(), [len(numeric_cols)]
    )
    coef_by_bucket = _array_literal(
        np.bincount(np.array(active_buckets, int), categorical_coefs, _SLOTS).tolist(),
        "double",
    )
    terms = [
        column * float(coef)
        for column, coef in zip(numeric_cols, numeric_coefs, strict=True)
    ]
    terms += [coef_by_bucket[bucket] for bucket in features.slots()]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal, passing it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _with_probability(
    df: DataFrame, features: Features, probability: Column, output_col: str
) -> DataFrame:
    return df.withColumns(features.columns()).select(
        *df.columns, probability.alias(output_col)
    )


def train_and_score(
    train_df: DataFrame,
    df: DataFrame,
    features: Features,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Train on the labeled rows of ``train_df`` and add the predicted positive-class probability to ``df``.

    If the training set is empty or has only one class, every row gets the smoothed positive rate.
    """
    with scratch_space(df.sparkSession):
        return _with_probability(
            df,
            features,
            _fit(
                _count_feature_combinations(
                    train_df, features, label_col, fold=F.lit(0)
                ),
                features,
            ),
            output_col,
        )


def score_out_of_fold(
    df: DataFrame,
    features: Features,
    label_col: str,
    key: str,
    output_col: str,
    num_folds: int = 5,
) -> DataFrame:
    """Add an out-of-fold probability to each row, avoiding label leakage.

    Rows are assigned to folds by a hash of the key, and each fold is scored by a model trained on the others.
    """
    fold = F.pmod(F.xxhash64(key), num_folds)

    def score_fold(held_out: int) -> Column:
        return F.when(
            fold == held_out,
            _fit(feature_counts.filter(F.col("fold") != held_out), features),
        )

    with scratch_space(df.sparkSession):
        feature_counts = _count_feature_combinations(df, features, label_col, fold)
        return _with_probability(
            df,
            features,
            F.coalesce(
                *run_concurrently(df.sparkSession, score_fold, range(num_folds))
            ),
            output_col,
        )


def fit_indicators(
    df: DataFrame, indicators: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Fit an exact ridge logistic regression on a few binary terms, returning ``rows`` and ``weight`` per term.

    The objective is the total log loss plus half the sum of squared weights. Spark counts the rows
    for each combination of terms, and Newton's method runs on those counts (at most 2**k).
    """
    if len(indicators) > 16:
        raise ValueError("too many terms to enumerate their combinations")
    terms = alias_columns(
        **{
            name: value.eqNullSafe(True).cast("int")
            for name, value in indicators.items()
        }
    )
    combinations = (
        df.groupBy(*terms).agg(F.count(label_col), F.count_if(label_col)).collect()
    )
    counts = np.array(sorted(combinations), dtype=float).reshape(
        -1, len(indicators) + 2
    )
    design = counts[:, :-2]
    totals = counts[:, -2]
    positives = counts[:, -1]
    results = zip(
        indicators,
        map(int, totals @ design),
        map(float, _fit_newton(design, totals, positives)),
        strict=True,
    )
    return create_small_dataframe(
        df.sparkSession, results, "term string, rows bigint, weight double"
    )


def _fit_newton(
    design: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            totals @ np.logaddexp(0, margins)
            - positives @ margins
            + weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(200):
        probability = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (totals * probability - positives) + weights
        hessian = design.T * (
            totals * probability * (1 - probability)
        ) @ design + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        # Backtrack on large steps, which can overshoot. Near the minimum the loss is too flat to compare.
        while np.abs(step).max() > 0.01 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-12:
            break
    return weights
