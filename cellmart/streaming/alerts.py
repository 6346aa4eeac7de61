"""Streaming alerts for locations with a high connection drop rate over a one-hour sliding window.

An alert is raised as soon as a window exceeds the threshold, and is updated or retracted as more events
arrive. Alerts therefore never wait for a window to close and always reflect all events processed so
far. Processed events and window counts are stored in tables partitioned by hour. Spark holds no
streaming state, regardless of backlog size, and files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmart.functions import bands, alias_columns, utc
from cellmart.jobs.incremental import refresh_changed_partitions
from cellmart.plans import silver
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import PROCESSING_TRIGGER_INTERVAL, start_foreach_batch, unique
from cellmart.streaming.totals import IncrementalAggregate

WINDOW_HOUR_COLUMN = "window_hour"
PROCESSED_EVENTS = unique.build_dedup_table_spec(
    "stream_drop_alerts_events", "monitoring"
)
DROP_WINDOWS = TableSpec(
    "stream_drop_windows", "monitoring", partition_by=(WINDOW_HOUR_COLUMN,)
)
DROP_ALERTS = TableSpec(
    "stream_drop_alerts", "monitoring", partition_by=(WINDOW_HOUR_COLUMN,)
)

WINDOW, SLIDE = "1 hour", "30 minutes"
MAX_DELAY = "1 hour"
MIN_SESSIONS = 5


def _filter_on_time_events(events: DataFrame) -> DataFrame:
    """Return valid events that have a location and were received within ``MAX_DELAY`` of their event time."""
    is_on_time = F.col("received_at") <= F.col("event_timestamp") + F.expr(
        f"INTERVAL {MAX_DELAY}"
    )
    on_time_df = events.filter(
        silver.is_valid_event() & F.col("location").isNotNull() & is_on_time
    )
    required_columns = (
        "event_id",
        "event_timestamp",
        "location",
        "dropped_connection",
        unique.RECEIVED_HOUR_COLUMN,
    )
    return unique.with_received_hour(on_time_df).select(*required_columns)


def _count_by_window(events: DataFrame) -> DataFrame:
    counts_df = events.groupBy(
        F.window("event_timestamp", WINDOW, SLIDE), "location"
    ).agg(
        *alias_columns(
            sessions=F.count("*"), dropped_connections=F.count_if("dropped_connection")
        )
    )
    window_columns = alias_columns(
        window_hour=utc.time_key("window.start"),
        window_start="window.start",
        window_end="window.end",
    )
    return counts_df.select(
        *window_columns, "location", "sessions", "dropped_connections"
    )


_WINDOW_AGGREGATE = IncrementalAggregate(
    key=(WINDOW_HOUR_COLUMN, "window_start", "window_end", "location"),
    of_events=_count_by_window,
    sums=("sessions", "dropped_connections"),
    maxima=(),
    finish=lambda df: df.withColumn(
        "drop_rate_pct", F.col("dropped_connections") * 100.0 / F.col("sessions")
    ),
)


def start(
    warehouse: Warehouse,
    events: DataFrame,
    min_sessions: int = MIN_SESSIONS,
    every: str | None = PROCESSING_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain the alert table, with one row per window and location whose drop rate exceeds the threshold."""
    on_time_df = _filter_on_time_events(events)
    events_table, windows_table, alerts_table = map(
        warehouse.table, (PROCESSED_EVENTS, DROP_WINDOWS, DROP_ALERTS)
    )
    events_table.create(on_time_df.schema)
    windows_table.create(_WINDOW_AGGREGATE.schema(on_time_df))
    alerts_table.create(_WINDOW_AGGREGATE.schema(on_time_df))

    def filter_alert_windows(counts_df: DataFrame) -> DataFrame:
        sessions = F.col("sessions")
        exceeds_threshold = (
            F.col("dropped_connections") * 100
            > sessions * bands.PROBLEM_DROP_RATE_ABOVE
        )
        return counts_df.filter((sessions >= min_sessions) & exceeds_threshold)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        unique.append_new_events(events_table, batch_df)
        _WINDOW_AGGREGATE.count_new_events(windows_table, events_table)
        refresh_changed_partitions(
            alerts_table, windows_table, filter_alert_windows, WINDOW_HOUR_COLUMN
        )

    return start_foreach_batch(
        on_time_df, warehouse, PROCESSED_EVENTS, write_batch, every, serves=DROP_ALERTS
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Read the current alerts."""
    return warehouse.read(DROP_ALERTS).drop(WINDOW_HOUR_COLUMN)
