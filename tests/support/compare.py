"""Helpers for collecting DataFrames into Python objects and comparing results."""

from __future__ import annotations

import bisect
import contextlib
import io
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tests.support.rows import Row


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect all rows as dicts, preserving their order."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    tuples = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def group_rows(rows: Iterable[Row], *key_columns: str) -> dict[tuple, list[Row]]:
    """Group rows by the given key columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return dict(groups)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(values: Iterable[Any]) -> list[tuple]:
    def value_key(value: Any) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0,) if value is None else (1, value)

    return [value_key(value) for value in values]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: Sequence[Row], expected: Sequence[Row]) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error from summation order."""
    assert len(actual) == len(expected)
    sorted_results = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for got, want in zip(*sorted_results, strict=True):
        assert list(got) == list(want)
        mismatches = {
            name: (got[name], want[name])
            for name in got
            if not _values_match(got[name], want[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {got}"


def is_percentile(value: float, population: Iterable[float], percent: int) -> bool:
    """Return whether the value occurs at a rank within n/1000 of ceil(percent * n / 100)."""
    sorted_values = sorted(population)
    target_rank = -(-percent * len(sorted_values) // 100)
    tolerance = len(sorted_values) / 1000
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def is_count_within_tolerance(estimate: int, values: Iterable[Any]) -> bool:
    """Return whether an estimate is within 15%, or within 2, of the number of distinct non-null values."""
    true_count = len(set(values) - {None})
    return abs(estimate - true_count) <= max(2, 0.15 * true_count)


def roc_auc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Compute ROC AUC: the probability that a positive scores above a negative, with ties counting as half."""
    negatives = sorted(
        score for score, label in zip(scores, labels, strict=True) if not label
    )
    positives = [score for score, label in zip(scores, labels, strict=True) if label]
    doubled_u = sum(
        bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u / 2 / len(positives) / len(negatives)
