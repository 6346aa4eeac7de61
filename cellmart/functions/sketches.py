"""Approximate aggregates using bounded-size, mergeable sketches, so no task has to collect an entire group."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, as_column

# Rank error is at most n / accuracy; results are exact for groups with fewer rows than this.
PERCENTILE_ACCURACY = 5_000


def percentiles(
    value: ColumnOrName, percents: Iterable[float], accuracy: int = PERCENTILE_ACCURACY
) -> Column:
    """Aggregate function: return an array of approximate percentiles, at rank ceil(p * n / 100) for each percent p."""
    # In floating point, 0.07 * 100 is just above 7 and would select rank 8, so reduce each fraction slightly.
    return F.percentile_approx(
        value, [percent / 100 * (1 - 1e-13) for percent in percents], accuracy
    )


def estimate_distinct_count(value: ColumnOrName) -> Column:
    """Aggregate function: estimate the number of distinct non-null values to within about 2%.

    The HyperLogLog sketch stays sparse up to a few hundred entries, so small counts are nearly exact.
    """
    hashed = F.when(as_column(value).isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed))
