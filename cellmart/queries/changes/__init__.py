"""Queries that load a table, apply incremental changes, and return its current state or history."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.jobs import customers, incremental, tables
from cellmart.operators.joins import union_all
from cellmart.plans import silver
from cellmart.queries.exports import Exports, drop_metadata_columns
from cellmart.sources import feeds
from cellmart.sources.warehouse import Warehouse

AUDIT_TIMESTAMP = datetime(2025, 6, 2, 12, tzinfo=UTC)


def upsert_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all account changes into the customer table and return the result."""
    exports = Exports(spark, data_dir)
    warehouse = exports.warehouse_with_silver(tables.CUSTOMERS)
    return drop_metadata_columns(
        customers.merge_all(warehouse, exports.raw(feeds.SUBSCRIBER_UPDATES)).rows()
    )


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged records for customers in the latest change batch."""
    updates = Exports(spark, data_dir).raw(feeds.SUBSCRIBER_UPDATES)
    (latest_batch_no,) = updates.agg(F.max("batch_no")).first()
    return customers.lookup_customers(
        upsert_customer(spark, data_dir),
        updates.filter(F.col("batch_no") == latest_batch_no),
    )


def _merge_change_batches(spark: SparkSession, data_dir: str) -> Warehouse:
    exports = Exports(spark, data_dir)
    warehouse = exports.warehouse_with_silver(tables.CUSTOMERS)
    customers.merge_by_batch(warehouse, exports.raw(feeds.SUBSCRIBER_UPDATES))
    return warehouse


def customer_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table's audit history, covering the initial load and each batch merge."""
    return customers.history(_merge_change_batches(spark, data_dir))


def customer_time_travel(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Merge all batches, then return customer snapshots at version 0, at version 2, and as of ``moment``."""
    warehouse = _merge_change_batches(spark, data_dir)
    table = warehouse.table(tables.CUSTOMERS.silver)
    snapshots = {
        "version_0": table.snapshot(0),
        "version_2": table.snapshot(min(2, table.snapshot().version)),
        "as_of": customers.as_of(warehouse, moment),
    }
    return union_all(
        snapshot.rows().select(
            *alias_columns(
                snapshot=F.lit(label),
                customer_id="customer_id",
                version_no=F.lit(snapshot.version),
            ),
            "gender",
            *customers.UPDATED_COLUMNS,
        )
        for label, snapshot in snapshots.items()
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental batch into the session table and return the result."""
    exports = Exports(spark, data_dir)
    warehouse = exports.warehouse_with_silver(tables.SESSIONS)
    return drop_metadata_columns(
        incremental.merge_sessions(
            warehouse, exports.raw(feeds.SESSION_INCREMENTS)
        ).rows()
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly network KPIs after recomputing the dates affected by the incremental batch."""
    exports = Exports(spark, data_dir)
    warehouse = exports.warehouse_with_silver(tables.SESSIONS)
    incremental.refresh_network_kpis(warehouse)
    incremental.merge_sessions(warehouse, exports.raw(feeds.SESSION_INCREMENTS))
    return drop_metadata_columns(incremental.refresh_network_kpis(warehouse).rows())


def schema_evolution_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session table after adding ``nps_score`` to its schema and appending the batch's new sessions."""
    exports = Exports(spark, data_dir)
    warehouse = exports.warehouse_with_silver(tables.SESSIONS)
    evolved_snapshot = incremental.append_scored_sessions(
        warehouse, exports.raw(feeds.SESSION_INCREMENTS)
    )
    output_columns = (
        "event_date",
        "network_type",
        "carrier",
        "download_mbps",
        "latency_ms",
        incremental.NPS_COLUMN,
    )
    return evolved_snapshot.rows().select(*silver.SESSIONS.key, *output_columns)
