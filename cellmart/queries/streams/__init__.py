"""Queries that replay an export through a streaming job in batches and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.jobs import customers, tables
from cellmart.queries.exports import Exports, drop_metadata_columns
from cellmart.sources.feeds import NETWORK_EVENTS, SUBSCRIBER_UPDATES
from cellmart.sources.replay import StreamReplay
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import (
    TRIGGER_IMMEDIATE,
    accounts,
    alerts,
    hops,
    hourly,
    unified,
    unique,
)
from cellmart.streaming.progress import Progress


def _create_event_replay(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, StreamReplay]:
    events_df = Exports(spark, data_dir).raw(NETWORK_EVENTS)
    return Warehouse.scratch(spark), StreamReplay(
        NETWORK_EVENTS, events_df, F.unix_seconds("received_at")
    )


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each streamed event to bronze exactly once and return the table."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    replay.play(hops.start_bronze(warehouse, replay.stream, TRIGGER_IMMEDIATE))
    return hops.read(warehouse, hops.BRONZE_EVENTS)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events, classified by a second stream that reads the bronze table incrementally."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    replay.play(
        *hops.start(warehouse, replay.stream, TRIGGER_IMMEDIATE, TRIGGER_IMMEDIATE)
    )
    return drop_metadata_columns(hops.read(warehouse, hops.SILVER_EVENTS))


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, volume and throughput of the bronze and silver streams after all input is processed."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    with Progress(warehouse) as listener:
        replay.play(
            *listener.watch(
                hops.start(
                    warehouse, replay.stream, TRIGGER_IMMEDIATE, TRIGGER_IMMEDIATE
                )
            )
        )
        return listener.report()


def stream_monitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows written to the monitoring feed, a narrow projection of live events for operators."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    replay.play(hops.start_monitor(warehouse, replay.stream, TRIGGER_IMMEDIATE))
    return hops.read(warehouse, hops.MONITOR_FEED)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, classified events with redelivered duplicates removed."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    replay.play(unique.start(warehouse, replay.stream, TRIGGER_IMMEDIATE))
    return drop_metadata_columns(warehouse.read(unique.UNIQUE_EVENTS)).drop(
        unique.RECEIVED_HOUR_COLUMN
    )


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly network KPIs updated from the event stream, including late-arriving events."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    replay.play(hourly.start(warehouse, replay.stream, TRIGGER_IMMEDIATE))
    return hourly.read(warehouse)


def stream_drop_alerts(
    spark: SparkSession, data_dir: str, min_sessions: int = alerts.MIN_SESSIONS
) -> DataFrame:
    """Return the one-hour sliding windows in which a location's connection drop rate exceeded 5%."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    replay.play(alerts.start(warehouse, replay.stream, min_sessions, TRIGGER_IMMEDIATE))
    return alerts.read(warehouse)


def stream_batch_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics from a single table populated by both the batch export and the event stream."""
    warehouse, replay = _create_event_replay(spark, data_dir)
    unified.load_batch(warehouse, Exports(spark, data_dir).sessions)
    replay.play(unified.start(warehouse, replay.stream, TRIGGER_IMMEDIATE))
    return unified.compute_daily_metrics(warehouse)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of account updates into the customer table and return the result."""
    exports = Exports(spark, data_dir)
    warehouse = exports.warehouse_with_silver(tables.CUSTOMERS)
    replay = StreamReplay(
        SUBSCRIBER_UPDATES,
        exports.raw(SUBSCRIBER_UPDATES),
        F.unix_seconds("changed_at"),
    )
    replay.play(accounts.start(warehouse, replay.stream, TRIGGER_IMMEDIATE))
    last_update_id = F.col(customers.LAST_UPDATE)["update_id"].alias("last_update_id")
    return warehouse.read(tables.CUSTOMERS.silver).select(
        "customer_id",
        "gender",
        "tenure_months",
        *customers.UPDATED_COLUMNS,
        last_update_id,
    )
