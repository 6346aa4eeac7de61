"""Upsert account updates into the silver customer table and query its version history.

Each merge rewrites the whole table as a new version (copy-on-write), so reads remain a plain scan. Each row
tracks its last applied update, so stale and duplicate updates are detected and ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.jobs.tables import CUSTOMERS
from cellmart.operators.dedup import greatest_per_key
from cellmart.operators.merge import upsert
from cellmart.plans import silver
from cellmart.sources.feeds import INTEGER, LONG, TIMESTAMP, build_schema
from cellmart.sources.table import Snapshot, Table
from cellmart.sources.warehouse import Warehouse

KEY = ("customer_id",)
UPDATED_COLUMNS = ("contract_type", "monthly_charges", "churn")

# Sequence columns that determine the order in which updates are applied.
UPDATE_ORDER = build_schema(batch_no=INTEGER, changed_at=TIMESTAMP, update_id=LONG)

# Audit columns: the sequence key of a row's last applied update, and the versions that inserted and last updated it.
LAST_UPDATE = "_last_update"
INSERTED_IN = "_inserted_in"
CHANGED_IN = "_changed_in"


def _get_latest_updates(updates_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    sequence_key = F.struct(*UPDATE_ORDER.names).alias(LAST_UPDATE)
    return greatest_per_key(
        updates_df.filter(F.isnotnull("customer_id")).select(
            *key_columns, sequence_key, *UPDATED_COLUMNS
        ),
        key_columns,
    )


def merge(
    table: Table,
    updates_df: DataFrame,
    commit_metadata: Mapping[str, Any] | None = None,
) -> Snapshot:
    """Atomically upsert each customer's latest update, ordered by (batch_no, changed_at, update_id).

    For existing customers, the contract, charges and churn flag are overwritten as given. Other attributes,
    including derived columns, are preserved. New customers are inserted. Updates with a null ID are skipped.
    """
    snapshot = table.snapshot()
    next_version = F.lit(snapshot.version + 1)
    changes_df = silver.with_silver_timestamp(
        _get_latest_updates(updates_df, KEY)
    ).withColumn(CHANGED_IN, next_version)
    merged_df = upsert(
        snapshot.rows(),
        changes_df,
        KEY,
        LAST_UPDATE,
        {"gender": F.lit("unknown"), INSERTED_IN: next_version},
    )
    inserted_count = F.count_if(F.col(INSERTED_IN) == next_version)
    counts = {
        "rows_inserted": inserted_count,
        "rows_updated": F.count_if(F.col(CHANGED_IN) == next_version) - inserted_count,
    }
    return table.write(
        merged_df,
        "MERGE",
        instead_of=snapshot.folders,
        counts=counts,
        notes=commit_metadata,
    )


def merge_all(warehouse: Warehouse, updates_df: DataFrame) -> Snapshot:
    """Merge all updates as a single table version."""
    return warehouse.register(merge(warehouse.table(CUSTOMERS.silver), updates_df))


def _find_pending_batches(customers_df: DataFrame, updates_df: DataFrame) -> set[int]:
    """Return the batch numbers containing an update newer than the customer's last applied update, if any."""
    applied_df = customers_df.select(*KEY, F.col(LAST_UPDATE).alias("taken"))
    joined_df = _get_latest_updates(updates_df, [*KEY, "batch_no"]).join(
        applied_df, list(KEY), "left"
    )
    pending_df = joined_df.filter(
        F.isnull("taken") | (F.col(LAST_UPDATE) > F.col("taken"))
    )
    return {
        batch_no for (batch_no,) in pending_df.select("batch_no").distinct().collect()
    }


def merge_by_batch(warehouse: Warehouse, updates_df: DataFrame) -> Snapshot:
    """Merge each batch of updates as a separate table version, in ascending batch order.

    A batch at or below the high-water mark is skipped only if it would be a no-op, so late-arriving rows
    are applied and an interrupted run is safe to retry. A version's event time is the maximum ``changed_at``
    across its own batch and all previously merged batches.
    """
    table = warehouse.table(CUSTOMERS.silver)
    snapshot = table.snapshot()
    batch_timestamps = dict(
        updates_df.groupBy("batch_no").agg(F.unix_micros(F.max("changed_at"))).collect()
    )
    if (highest_batch_no := snapshot.notes.get("highest_batch_no")) is not None:
        late_batches = _find_pending_batches(
            snapshot.rows(), updates_df.filter(F.col("batch_no") <= highest_batch_no)
        )
        batch_timestamps = {
            batch_no: max_changed_at
            for batch_no, max_changed_at in batch_timestamps.items()
            if batch_no > highest_batch_no or batch_no in late_batches
        }
    for batch_no, max_changed_at in sorted(batch_timestamps.items()):
        batch_watermarks = {
            "highest_batch_no": batch_no,
            "changed_until_micros": max_changed_at,
        }
        commit_metadata = {
            name: max(value, snapshot.notes.get(name, value))
            for name, value in batch_watermarks.items()
        }
        commit_metadata |= {"batch_no": batch_no, "batch_version": snapshot.version + 1}
        snapshot = merge(
            table, updates_df.filter(F.col("batch_no") == batch_no), commit_metadata
        )
    return warehouse.register(snapshot)


def history(warehouse: Warehouse) -> DataFrame:
    """Summarize each load and merge of the customer table from its commit history."""
    counts = F.col("counts")
    commit_metadata = F.col("notes")
    is_batch_merge = commit_metadata["batch_version"].cast("int") == F.col("version")
    loaded_count = F.when(F.col("operation") == "WRITE", counts["rows_written"])
    history_df = warehouse.table(CUSTOMERS.silver).history()
    return history_df.select(
        *alias_columns(
            version_no="version",
            operation="operation",
            batch_no=F.when(is_batch_merge, commit_metadata["batch_no"].cast("int")),
            version_time=F.when(
                is_batch_merge,
                F.timestamp_micros(
                    commit_metadata["changed_until_micros"].cast("long")
                ),
            ),
            rows_inserted=F.coalesce(counts["rows_inserted"], loaded_count, F.lit(0)),
            rows_updated=F.coalesce(counts["rows_updated"], F.lit(0)),
            row_count=counts["rows_written"],
        )
    ).orderBy("version_no")


def as_of(warehouse: Warehouse, event_time: datetime) -> Snapshot:
    """Return the latest batch version with no changes after ``event_time``, or version 0 if there is none.

    This uses event time (``changed_at``). To time travel by commit time, see :meth:`Table.snapshot_at`.
    """
    (version,) = (
        history(warehouse)
        .filter(F.col("version_time") <= F.lit(event_time))
        .agg(F.max("version_no"))
        .first()
    )
    return warehouse.table(CUSTOMERS.silver).snapshot(version or 0)


def lookup_customers(
    customers_df: DataFrame, customer_ids: DataFrame | Iterable[str]
) -> DataFrame:
    """Return the current contract, charges and churn flag for the given customer IDs.

    A short list of IDs is applied as a scan filter; a DataFrame with a ``customer_id`` column uses a left semi join.
    """
    accounts_df = customers_df.select(*KEY, *UPDATED_COLUMNS)
    if isinstance(customer_ids, DataFrame):
        return accounts_df.join(
            customer_ids.select(*KEY).distinct(), list(KEY), "left_semi"
        )
    return accounts_df.filter(F.col("customer_id").isin(list(customer_ids)))
