"""Load session batches incrementally, at a cost proportional to the affected date partitions.

A session's date is derived from its key, so matching rows are always in the same date partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

from cellmart.jobs.layers import SOURCE_VERSION_METADATA_KEY, build_lineage_metadata
from cellmart.jobs.tables import NETWORK_KPIS, SESSIONS
from cellmart.operators.merge import anti_join, replace_by_key
from cellmart.plans import gold, silver
from cellmart.session import materialize, scratch_space
from cellmart.sources.feeds import DOUBLE
from cellmart.sources.table import Snapshot, Table
from cellmart.sources.warehouse import Warehouse

NPS_COLUMN = "nps_score"
NPS_COMMENT = "Net Promoter Score given by the customer, 0 to 10"

# Commit metadata entry that maps each partition value to the version in which its rows last changed.
_CHANGED_IN_METADATA_KEY = "changed_in"


def get_partition_values(df: DataFrame, partition_column: str) -> list:
    """Return the distinct values of a partition column, such as dates or hours."""
    return [value for (value,) in df.select(partition_column).distinct().collect()]


def build_change_metadata(
    snapshot: Snapshot, partition_values: Iterable[object]
) -> dict[str, Any]:
    """Build metadata for the commit after ``snapshot`` that tells :func:`refresh_changed_partitions` what changed."""
    partition_versions = dict.fromkeys(map(str, partition_values), snapshot.version + 1)
    return {
        _CHANGED_IN_METADATA_KEY: snapshot.notes.get(_CHANGED_IN_METADATA_KEY, {})
        | partition_versions
    }


def _clean_raw_sessions(raw_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Clean a batch of raw sessions, keeping NPS scores only if the target table has the column."""
    include_nps = (
        NPS_COLUMN in raw_df.columns and NPS_COLUMN in snapshot.schema.fieldNames()
    )
    cleaning = silver.SCORED_SESSIONS if include_nps else silver.SESSIONS
    return materialize(silver.with_silver_timestamp(cleaning.clean(raw_df)), "delivery")


def merge_sessions(warehouse: Warehouse, raw_df: DataFrame) -> Snapshot:
    """Upsert new, late-arriving and corrected raw sessions into silver.

    Entire date partitions are rewritten, because a correction may move a session to another network type.
    """
    table = warehouse.table(SESSIONS.silver)
    snapshot = table.snapshot()
    with scratch_space(warehouse.spark):
        incoming_df = _clean_raw_sessions(raw_df, snapshot)
        dates = get_partition_values(incoming_df, "event_date")
        affected = snapshot.restrict("event_date", dates)
        metadata = build_change_metadata(snapshot, dates)
        merged_df = replace_by_key(affected.rows(), incoming_df, silver.SESSIONS.key)
        return warehouse.register(
            table.write(merged_df, "MERGE", instead_of=affected.folders, notes=metadata)
        )


def append_scored_sessions(warehouse: Warehouse, raw_df: DataFrame) -> Snapshot:
    """Add the ``nps_score`` column to silver and append the sessions that are not already present.

    Existing files are not rewritten; their rows read the new column as null.
    """
    table = warehouse.table(SESSIONS.silver)
    snapshot = table.add_column(NPS_COLUMN, DOUBLE, NPS_COMMENT)
    with scratch_space(warehouse.spark):
        incoming_df = _clean_raw_sessions(raw_df, snapshot)
        dates = get_partition_values(incoming_df, "event_date")
        new_df = anti_join(
            incoming_df,
            snapshot.restrict("event_date", dates).rows(),
            silver.SESSIONS.key,
        )
        return warehouse.register(
            table.append(new_df, notes=build_change_metadata(snapshot, dates))
        )


def refresh_changed_partitions(
    target: Table,
    source: Table,
    transform: Callable[[DataFrame], DataFrame],
    column: str,
) -> Snapshot:
    """Recompute the partitions of ``target`` that have changed in ``source``.

    The target records the last processed source version in the same commit as its data. The source's change
    metadata covers everything since then, including interrupted runs and consecutive writes. If the
    source has been overwritten since, the target is fully rebuilt.
    """
    source_snapshot = source.snapshot()
    target_snapshot = target.latest()
    processed_version = (
        target_snapshot.notes.get(SOURCE_VERSION_METADATA_KEY, -1)
        if target_snapshot
        else -1
    )
    if processed_version < source_snapshot.replaced_in:
        return target.replace(
            transform(source_snapshot.rows()),
            notes=build_lineage_metadata(source_snapshot),
        )
    changed_values = [
        value
        for value, version in source_snapshot.notes.get(
            _CHANGED_IN_METADATA_KEY, {}
        ).items()
        if version > processed_version
    ]
    if not changed_values:
        return target_snapshot
    refreshed_df = transform(source_snapshot.restrict(column, changed_values).rows())
    stale_folders = target_snapshot.restrict(column, changed_values).folders
    return target.write(
        refreshed_df,
        "REFRESH",
        instead_of=stale_folders,
        notes=build_lineage_metadata(source_snapshot),
    )


def refresh_network_kpis(warehouse: Warehouse) -> Snapshot:
    """Refresh the hourly network KPIs, recomputing only the dates that changed in silver."""
    target = warehouse.table(NETWORK_KPIS.gold)
    source = warehouse.table(SESSIONS.silver)
    refreshed = refresh_changed_partitions(
        target,
        source,
        lambda df: gold.with_gold_timestamp(gold.network_kpis(df)),
        "event_date",
    )
    return warehouse.register(refreshed)
