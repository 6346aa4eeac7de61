"""Distributed row numbers and running totals over a table or large groups, without a single-task sort.

Rows are range-partitioned; each partition is processed independently and offset by the total of the
preceding partitions. The partitions are materialized first, because their boundaries come from
sampling and must not change when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName
from cellmart.operators.joins import join_null_safe
from cellmart.session import materialize

_SLICE, _BEFORE = "_slice", "_before"


def _with_offsets(
    partitioned_df: DataFrame, value: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add an offset column: the sum of ``value`` over the group's rows in all preceding partitions."""
    totals_df = partitioned_df.groupBy(*within, _SLICE).agg(F.sum(value).alias(_BEFORE))
    # A group has at most one row per partition here, regardless of table size, so a single-task sort is safe.
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets_df = totals_df.withColumn(
        _BEFORE, F.sum(_BEFORE).over(preceding_window)
    ).filter(F.isnotnull(_BEFORE))
    joined_df = join_null_safe(
        partitioned_df, F.broadcast(offsets_df), [*within, _SLICE], "left"
    )
    return joined_df.withColumn(_BEFORE, F.coalesce(_BEFORE, F.lit(0)))


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``. Ties are broken arbitrarily."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this ID hold the 0-based row index within the partition.
    local_row_number = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    partitioned_df = materialize(
        sorted_df.withColumns(
            {_SLICE: F.spark_partition_id(), output_col: local_row_number}
        ),
        "ranked",
    )
    return _with_offsets(partitioned_df, F.lit(1)).select(
        *df.columns, (F.col(output_col) + F.col(_BEFORE)).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value_col`` ordered by ``order_by``, including the current row and its ties.

    The total resets for each group defined by the ``within`` columns.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        ),
        "sliced",
    )
    local_total = F.sum(value_col).over(
        Window.partitionBy(_SLICE, *within).orderBy(*order_by)
    )
    return _with_offsets(partitioned_df, F.col(value_col), within).select(
        *df.columns, (local_total + F.col(_BEFORE)).alias(output_col)
    )
