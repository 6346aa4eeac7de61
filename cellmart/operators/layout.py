"""Repartitioning and clustering to control output file sizes and improve data skipping."""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from cellmart.operators.joins import join_null_safe
from cellmart.session import TASK_BYTES

Z_VALUE = "_z"

# If present, this column sets the sort order on write and is dropped from the output.
FILE_ORDER = "_file_order"

# Each clustering column is split into 2**8 ranges, with boundaries estimated from this many sampled rows.
_BITS = 8
_BOUNDARY_SAMPLE_SIZE = 20_000


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns. Spark splits skewed partitions and coalesces small ones.

    This is a no-op for unpartitioned tables: each task writes one file, and Spark has already sized the tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def sample_range_boundaries(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return ascending boundaries that split each column's non-null values into ranges with similar row counts.

    The boundaries come from a fixed-size sample and affect only the physical layout.
    """
    fraction = min(1.0, _BOUNDARY_SAMPLE_SIZE / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=0).collect()
    boundaries = {}
    for name in columns:
        if values := sorted(row[name] for row in sample if row[name] is not None):
            boundaries[name] = [
                values[step * len(values) >> _BITS] for step in range(1, 1 << _BITS)
            ]
    return boundaries


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal, passing it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values, default=str)), "array<string>").cast(
        ArrayType(element_type)
    )


def with_z_value(df: DataFrame, boundaries: Mapping[str, list]) -> DataFrame:
    """Add ``_z``, the row's position on a Z-order curve over the ranges of several columns.

    Each column's range is found by binary search over its boundaries. The searches are interleaved,
    and each comparison contributes the next bit of the result.
    """
    if len(boundaries) * _BITS > 62:
        raise ValueError(f"cannot cluster on more than {62 // _BITS} columns")
    index_cols = {name: f"_passed_{name}" for name in boundaries}
    boundary_arrays = {
        name: _array_literal(values, df.schema[name].dataType)
        for name, values in boundaries.items()
    }
    df = df.withColumns(
        {Z_VALUE: F.lit(0).cast("long"), **dict.fromkeys(index_cols.values(), F.lit(0))}
    )
    for stride in (1 << bit for bit in reversed(range(_BITS))):
        z_value, next_indices = F.col(Z_VALUE), {}
        for name, index_col in index_cols.items():
            boundary = F.element_at(boundary_arrays[name], F.col(index_col) + stride)
            z_bit = F.when(F.col(name) >= boundary, 1).otherwise(0)
            z_value = z_value * 2 + z_bit
            next_indices[index_col] = F.col(index_col) + z_bit * stride
        df = df.withColumns({Z_VALUE: z_value, **next_indices})
    return df.drop(*index_cols.values())


def target_file_count(total_bytes: float, file_bytes: int) -> int:
    """Return the number of files needed to hold ``total_bytes``, with a minimum of one."""
    return max(1, math.ceil(total_bytes / file_bytes))


def _assign_write_tasks(
    sizes: Mapping[tuple, float], file_bytes: int, cores: int
) -> dict[tuple, range]:
    """Map each partition to its write task ids, one per file. Only small partitions share a task, the least loaded."""
    small_partitions = {
        partition: size
        for partition, size in sizes.items()
        if size <= min(file_bytes, TASK_BYTES)
    }
    num_tasks = min(
        len(small_partitions),
        max(cores, math.ceil(sum(small_partitions.values()) / TASK_BYTES)),
    )
    assignments = {}
    load_heap = [(0, task_id) for task_id in range(num_tasks)]
    for partition in sorted(sizes, key=sizes.get, reverse=True):
        if partition in small_partitions:
            load, task_id = load_heap[0]
            heapq.heapreplace(load_heap, (load + sizes[partition], task_id))
            assignments[partition] = range(task_id, task_id + 1)
        else:
            assignments[partition] = range(
                num_tasks, num_tasks + target_file_count(sizes[partition], file_bytes)
            )
            num_tasks = assignments[partition].stop
    return assignments


def repartition_by_file_size(
    df: DataFrame,
    partition_by: Sequence[str],
    sizes: Mapping[tuple, float],
    file_bytes: int,
) -> DataFrame:
    """Repartition so that each table partition is written as the fewest evenly sized files of up to ``file_bytes``.

    ``sizes`` maps partition values to bytes on disk. Each task writes one file, or several small partitions
    totaling about ``TASK_BYTES``, so the task count grows with the table while task size stays bounded.
    """
    spark = df.sparkSession
    total_bytes = sum(sizes.values())
    row_hash = F.xxhash64(*df.columns)
    cores = spark.sparkContext.defaultParallelism
    if not partition_by:
        return df.repartition(target_file_count(total_bytes, file_bytes), row_hash)
    if total_bytes <= min(file_bytes, TASK_BYTES):
        return df.repartition(cores, *partition_by)
    assignments = _assign_write_tasks(sizes, file_bytes, cores)
    assignments_df = spark.createDataFrame(
        [
            (*values, len(task_ids), task_ids.start)
            for values, task_ids in assignments.items()
        ],
        f"{df.select(*partition_by).schema.toNullable().toDDL()}, _pieces int, _first_task int",
    )
    # Safe to broadcast: there is one row per partition, and the data already fits in a dict on the driver.
    joined = join_null_safe(df, F.broadcast(assignments_df), partition_by, "left")
    num_tasks = max(task_ids.stop for task_ids in assignments.values())
    task_id = F.coalesce(
        F.col("_first_task") + F.pmod(row_hash, "_pieces"),
        F.pmod(F.xxhash64(*partition_by), num_tasks),
    )
    return joined.repartitionById(num_tasks, task_id.cast("int")).select(df.columns)


def cluster_by_z_order(
    df: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    sizes: Mapping[tuple, float],
    file_bytes: int,
    reference_df: DataFrame | None = None,
) -> DataFrame:
    """Z-order each partition's rows by the ``cluster_by`` columns.

    If no entry in ``sizes`` exceeds ``file_bytes``, each partition becomes one file, as in
    :func:`repartition_by_file_size`. Otherwise rows are range-partitioned along the curve into file-sized ranges.
    A row hash breaks ties, so a hot value is spread over many files instead of one. If ``df`` is expensive
    to compute, pass a similarly distributed ``reference_df`` to sample the Z-order boundaries from.
    """
    columns = df.columns
    sort_cols = [name for name in cluster_by if name not in partition_by]
    if len(sort_cols) > 1:
        df = with_z_value(
            df,
            sample_range_boundaries(
                df if reference_df is None else reference_df, sort_cols
            ),
        )
        sort_cols = [Z_VALUE, *sort_cols]

    if max(sizes.values(), default=0) > file_bytes:
        range_key = F.struct(*sort_cols, F.xxhash64(*columns))
        df = df.repartitionByRange(
            target_file_count(sum(sizes.values()), file_bytes), *partition_by, range_key
        )
    else:
        df = (
            repartition_by_file_size(df, partition_by, sizes, file_bytes)
            if partition_by
            else df.repartition(1)
        )
    return df.select(
        *columns, *([F.struct(*sort_cols).alias(FILE_ORDER)] if sort_cols else [])
    )
