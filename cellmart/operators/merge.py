"""Keyed merges implemented as null-safe joins. Keys must be unique on both sides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.operators.joins import join_null_safe, union_all


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no matching key in ``right``."""
    return join_null_safe(left, right.select(*key), key, "left_anti")


def replace_by_key(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``target`` with matching rows replaced by those in ``source``, and unmatched source rows inserted."""
    return union_all([anti_join(target, source, key), source])


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    sequence_col: str,
    on_insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``target`` with a single full outer join and return the full table.

    An update overwrites only the columns in ``changes``, including with nulls. A change with a new key
    inserts a row, filling the other columns from ``on_insert`` or with null. ``sequence_col`` orders
    the changes and is stored in the row. A change that is not newer than the stored value is ignored,
    so late and duplicate changes are tolerated.
    """
    defaults = dict(on_insert or {})
    change = F.col("_change")
    flagged_target = target.withColumn("_is_stored", F.lit(True))
    change_structs = changes.select(F.struct(*changes.columns).alias("_change"))
    joined = flagged_target.join(
        change_structs,
        [F.col(name).eqNullSafe(change[name]) for name in key],
        "full_outer",
    )
    should_apply = change.isNotNull()
    if sequence_col in target.columns:
        should_apply &= F.isnull(sequence_col) | (
            change[sequence_col] > F.col(sequence_col)
        )

    def merge_column(name: str) -> Column:
        current_value = F.col(name) if name in target.columns else None
        if name in changes.columns:
            return F.when(should_apply, change[name]).otherwise(current_value)
        return (
            F.when(F.isnull("_is_stored"), defaults[name]).otherwise(current_value)
            if name in defaults
            else current_value
        )

    output_cols = dict.fromkeys([*target.columns, *changes.columns, *defaults])
    return joined.select(*(merge_column(name).alias(name) for name in output_cols))
