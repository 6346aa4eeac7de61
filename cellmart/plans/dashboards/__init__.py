"""Datasets for the network, signal and customer dashboards, computed from the gold tables.

Means are unweighted: every gold row counts equally regardless of its session or customer count, so they
describe the typical hour or segment. For session- or customer-weighted metrics, see the insights package.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_N = 20


def sort_descending(
    df: DataFrame, metric_col: str, tiebreakers: Sequence[str | Column]
) -> DataFrame:
    """Sort by a metric, descending with nulls last, using ``tiebreakers`` for a deterministic order."""
    return df.orderBy(F.desc(metric_col), *tiebreakers)
