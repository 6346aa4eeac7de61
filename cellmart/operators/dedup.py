"""Deduplicate rows by key and find the duplicates that get dropped.

Deduplication uses an aggregation instead of a window: each task aggregates its own rows first, so even a
key covering a third of the table shuffles only one row per task. Whole rows are compared, so the result
is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.session import materialize, get_shuffle_partitions

# Approximate maximum number of rows one task handles for a single key.
_ROWS_PER_TASK = 100_000

# Maximum number of hot keys to filter on explicitly. Any other key then has at most a thousandth of the rows.
_HOTTEST_KEYS = 1_000


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    first_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in key and name not in first_by
    ]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(F.struct(*first_by, *other_cols)).alias("_chosen")
    )
    return deduplicated.select(*key, "_chosen.*")


def least_per_key(
    rows: DataFrame, key: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key, ordering by ``first_by`` and then the other columns from left to right.

    Nulls sort first and strings compare by code point. The key columns come first in the result.
    """
    return _deduplicate_by_key(rows, key, first_by, F.min)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], first_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, using the same ordering as :func:`least_per_key`."""
    return _deduplicate_by_key(rows, key, first_by, F.max)


def find_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], hot_key_threshold: int = _ROWS_PER_TASK
) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from key hash collisions.

    Hot keys are selected with a filter, because the join would send all of a key's rows to one task.
    """
    hashed = rows.withColumn("_key_hash", F.xxhash64(*key))
    duplicate_keys = materialize(
        hashed.groupBy("_key_hash").count().filter(F.col("count") > 1), "repeated-keys"
    )
    hot_keys = (
        duplicate_keys.filter(F.col("count") > hot_key_threshold)
        .orderBy(F.desc("count"))
        .take(_HOTTEST_KEYS)
    )
    is_hot = F.col("_key_hash").isin([key_hash for key_hash, _ in hot_keys])
    non_hot_duplicates = hashed.filter(~is_hot).join(
        duplicate_keys, "_key_hash", "left_semi"
    )
    return non_hot_duplicates.unionByName(hashed.filter(is_hot)).select(rows.columns)


def find_dropped_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return exactly the rows that :func:`least_per_key` drops, including exact duplicates.

    This scans the input several times. If most keys are unique, prefilter with :func:`find_duplicate_candidates`.
    """
    row_counts = materialize(
        rows.groupBy(rows.columns).agg(F.count("*").alias("_copies")), "variants"
    )
    retained = least_per_key(row_counts, key).withColumn("_copies", F.lit(-1))
    dropped_counts = (
        row_counts.unionByName(retained)
        .groupBy(rows.columns)
        .agg(F.sum("_copies").alias("_copies"))
    )
    return repeat_rows(dropped_counts, "_copies")


def repeat_rows(
    rows: DataFrame, copies: str, per_chunk: int = _ROWS_PER_TASK
) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column. Large counts are split across tasks."""
    count = F.col(copies)
    chunks = rows.filter(count > 0).withColumn(
        "_made", F.explode(F.sequence(F.lit(0), count - 1, F.lit(per_chunk)))
    )
    chunk_size = F.least(count - F.col("_made"), F.lit(per_chunk)).cast("int")
    # Use an explicit partition count: chunks are tiny until exploded, so Spark would coalesce them into one task.
    exploded = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    ).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), chunk_size)))
    return exploded.drop(copies, "_made", "_copy")
