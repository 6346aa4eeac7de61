"""Tests that jobs potentially sensitive to task retries stay correct under repeated shuffle output loss."""

from __future__ import annotations

from contextlib import closing

import pytest

from cellmart.queries import changes, insights, quality, star
from tests.support.compare import assert_same_rows
from tests.support.exports import ExportFolder
from tests.support.losses import run_with_shuffle_loss


@pytest.fixture(scope="module")
def sample(spark, data_root):
    with closing(ExportFolder(spark, data_root / "sf0.001")) as runner:
        yield runner


@pytest.mark.parametrize(
    "query",
    [
        changes.customer_table_history,
        quality.silver_rejected_rows,
        insights.retention_targets,
    ],
)
def test_counts_duplicates_and_ranks_are_exact_after_shuffle_loss(sample, query):
    rows = run_with_shuffle_loss(sample.spark, sample.path, query)
    assert_same_rows(rows, sample.defined(query.__name__))


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (star.fact_signal_metrics, ("signal_id", "cell_key")),
        (star.fact_customer_usage, ("usage_id", "customer_key")),
    ],
)
def test_fact_rows_appear_exactly_once_with_unique_ids(sample, query, keys):
    rows = run_with_shuffle_loss(sample.spark, sample.path, query)
    rows_without_keys = [
        {name: value for name, value in row.items() if name not in keys} for row in rows
    ]
    assert_same_rows(
        rows_without_keys, sample.defined(f"{query.__name__}_without_keys")
    )
    assert len({row[keys[0]] for row in rows}) == len(rows)
