"""Business insights computed from silver tables. Rows are weighted equally and results are not rounded."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName


def rate_pct(condition: ColumnOrName) -> Column:
    """Return an aggregate expression for the percentage of all rows where the condition is true."""
    return F.count_if(condition) * 100.0 / F.count("*")


def ratio_to_baseline(
    metric_col: str, is_baseline: Column, *partition_cols: str
) -> Column:
    """Divide a metric by the baseline row's value, returning null if the baseline is missing or 0.

    Intended for aggregated data, where each window partition holds only a few category rows.
    """
    baseline = F.max(F.when(is_baseline, F.col(metric_col))).over(
        Window.partitionBy(*partition_cols)
    )
    return F.try_divide(metric_col, baseline)
