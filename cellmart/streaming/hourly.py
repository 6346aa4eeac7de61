"""Hourly network KPIs from live events, updated whenever a late event arrives.

Each micro-batch is deduplicated against previously processed events. The new events are then merged
into the stored hourly aggregates, so no hour is ever recomputed from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmart.functions import exact, alias_columns, utc
from cellmart.plans import silver
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import PROCESSING_TRIGGER_INTERVAL, start_foreach_batch, unique
from cellmart.streaming.totals import IncrementalAggregate

HOURLY_KPIS = TableSpec("stream_hourly_kpis", "gold", partition_by=("time_key",))
COUNTED_EVENTS = unique.build_dedup_table_spec("stream_hourly_kpis_events", "gold")

_SERVICE_KEY = ("location", "network_type", "carrier")
_SUM_COLUMNS = ("download_mbps", "latency_ms", "data_usage_mb")
_METRIC_COLUMNS = (*_SUM_COLUMNS, "dropped_connection", "vonr_enabled")

KPI_COLUMNS = (
    "hour_start",
    *_SERVICE_KEY,
    "total_sessions",
    "dropped_connections",
    "dropped_connection_rate_pct",
    "vonr_penetration_pct",
    "avg_download_mbps",
    "max_download_mbps",
    "avg_latency_ms",
    "total_data_usage_mb",
)


def _aggregate_hourly(events: DataFrame) -> DataFrame:
    hour_columns = alias_columns(
        time_key=utc.time_key("event_timestamp"),
        hour_start=utc.hour_start("event_timestamp"),
    )
    return events.groupBy(*hour_columns, *_SERVICE_KEY).agg(
        *alias_columns(
            total_sessions=F.count("*"),
            dropped_connections=F.count_if("dropped_connection"),
            _vonr_sessions=F.count_if("vonr_enabled"),
            max_download_mbps=exact.rounded(F.max("download_mbps")),
        ),
        *exact.partial_sums(*_SUM_COLUMNS),
    )


def _with_kpis(sums: DataFrame) -> DataFrame:
    sessions = F.col("total_sessions")
    return sums.withColumns(
        {
            "dropped_connection_rate_pct": exact.percent(
                "dropped_connections", sessions
            ),
            "vonr_penetration_pct": exact.percent("_vonr_sessions", sessions),
            "avg_download_mbps": exact.ExactSum.stored("download_mbps").mean(sessions),
            "avg_latency_ms": exact.ExactSum.stored("latency_ms").mean(sessions),
            "total_data_usage_mb": exact.ExactSum.stored("data_usage_mb").total(),
        }
    )


_HOURLY_AGGREGATE = IncrementalAggregate(
    key=("time_key", "hour_start", *_SERVICE_KEY),
    of_events=_aggregate_hourly,
    sums=(
        "total_sessions",
        "dropped_connections",
        "_vonr_sessions",
        *exact.partial_sum_columns(*_SUM_COLUMNS),
    ),
    maxima=("max_download_mbps",),
    finish=_with_kpis,
)


def start(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = PROCESSING_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Incrementally update the hourly KPIs from a stream of raw or already cleaned events."""
    cleaned_df = silver.clean_events(events).select(
        "event_id", "event_timestamp", "received_at", *_SERVICE_KEY, *_METRIC_COLUMNS
    )
    cleaned_df = unique.with_received_hour(cleaned_df)
    events_table = warehouse.table(COUNTED_EVENTS)
    kpis_table = warehouse.table(HOURLY_KPIS)
    events_table.create(cleaned_df.schema)
    kpis_table.create(_HOURLY_AGGREGATE.schema(cleaned_df))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        unique.append_new_events(events_table, batch_df)
        _HOURLY_AGGREGATE.count_new_events(kpis_table, events_table)

    return start_foreach_batch(
        cleaned_df, warehouse, COUNTED_EVENTS, write_batch, every, serves=HOURLY_KPIS
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Read the current KPIs, one row per hour, location, network type and carrier."""
    return warehouse.read(HOURLY_KPIS).select(*KPI_COLUMNS)
