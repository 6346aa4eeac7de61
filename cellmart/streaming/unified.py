"""A unified session table loaded from both the batch export and the live stream.

Its first partition column is the origin, so each source writes without affecting the other's rows.
They cannot write concurrently: stop the stream for a batch load, then resume it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmart.functions import alias_columns, parsing, utc
from cellmart.plans import silver
from cellmart.sources.table import Snapshot, TableSpec
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import (
    LAST_BATCH_PROPERTY,
    PROCESSING_TRIGGER_INTERVAL,
    is_new_batch,
    start_foreach_batch,
)

UNIFIED_SESSIONS = TableSpec(
    "unified_sessions",
    "silver",
    partition_by=("origin", "event_date"),
    takes_appends=True,
)


def load_batch(warehouse: Warehouse, sessions: DataFrame) -> Snapshot:
    """Overwrite the table's batch partitions with the given silver sessions, leaving streamed rows unchanged."""
    table = warehouse.table(UNIFIED_SESSIONS)
    batch_df = sessions.withColumn("origin", F.lit("batch"))
    batch_partitions = table.create(batch_df.schema).restrict("origin", ["batch"])
    return warehouse.register(
        table.write(batch_df, "LOAD", instead_of=batch_partitions.folders)
    )


def start(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = PROCESSING_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Clean and classify live events and append them to the table."""
    partition_columns = {
        "origin": F.lit("stream"),
        "event_date": utc.date_text("event_timestamp"),
    }
    cleaned_df = silver.clean_events(events).withColumns(partition_columns)
    table = warehouse.table(UNIFIED_SESSIONS)
    table.create(cleaned_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(table, batch_id):
            table.append(batch_df, notes={LAST_BATCH_PROPERTY: batch_id})

    return start_foreach_batch(
        cleaned_df, warehouse, UNIFIED_SESSIONS, write_batch, every
    )


def compute_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Return session counts by origin and overall drops, mean latency and mean speed per day and network type."""
    aggregations = alias_columns(
        batch_sessions=F.count_if(F.col("origin") == "batch"),
        stream_sessions=F.count_if(F.col("origin") == "stream"),
        dropped_connections=F.count_if("dropped_connection"),
        avg_latency_ms=F.avg("latency_ms"),
        avg_download_mbps=F.avg("download_mbps"),
    )
    network_type = parsing.non_empty("network_type").alias("network_type")
    return (
        warehouse.read(UNIFIED_SESSIONS)
        .groupBy("event_date", network_type)
        .agg(*aggregations)
    )
