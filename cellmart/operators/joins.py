"""Join and union helpers with support for null-safe key matching and skewed keys."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName
from cellmart.session import get_shuffle_partitions


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) equi-join, keeping the left side's key columns."""
    aliases = {name: unique_column_name(f"right_{name}", left, right) for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: ColumnOrName,
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, spreading hot keys across tasks by a hash of ``salt``.

    The join is null-safe. Detecting hot keys requires a scan of the key column, unless ``counts`` already
    provides the number of rows per key in a column named ``count``.
    """
    num_buckets = _salt_buckets_per_key(df, key, counts)
    bucket_col = unique_column_name("piece", df, lookup_df)
    salted = df.withColumn(
        bucket_col, F.pmod(F.xxhash64(salt), num_buckets).cast("int")
    )
    replicated = lookup_df.withColumn(
        bucket_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_null_safe(salted, replicated, [key, bucket_col], how).drop(bucket_col)


def _salt_buckets_per_key(df: DataFrame, key: str, counts: DataFrame | None) -> Column:
    """Return the number of salt buckets each key needs so that no bucket exceeds the average rows per task."""
    if counts is None:
        counts = df.groupBy(key).count()
        total_rows = df.count()
    else:
        total_rows = counts.agg(F.sum("count")).first()[0] or 0
    rows_per_task = max(1, total_rows / get_shuffle_partitions(df.sparkSession))
    # Safe to collect: there are fewer keys above this threshold than tasks, regardless of table size.
    hot_keys = (
        counts.filter(F.col("count") > rows_per_task)
        .select(F.xxhash64(key), "count")
        .collect()
    )
    if not hot_keys:
        return F.lit(1)
    bucket_counts = {
        key_hash: math.ceil(count / rows_per_task)
        for key_hash, count in sorted(hot_keys, key=lambda row: -row[1])
    }
    bucket_map = F.expr(
        f"map({', '.join(f'{key_hash}L, {num_buckets}' for key_hash, num_buckets in bucket_counts.items())})"
    )
    return F.when(
        F.xxhash64(key).isin(list(bucket_counts)), bucket_map[F.xxhash64(key)]
    ).otherwise(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
