"""Deduplicate live events, no matter how late a duplicate arrives.

A watermark would evict old ids, and without one Spark's state would grow unbounded, so events are
deduplicated against the target table itself. Duplicates share their ``received_at``, and the table is
partitioned by its hour: a batch reads the current hour, and earlier ones only if it has duplicates from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmart.functions import utc
from cellmart.jobs.incremental import get_partition_values
from cellmart.plans import silver
from cellmart.session import kept_in_memory
from cellmart.sources.table import Snapshot, Table, TableSpec
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import PROCESSING_TRIGGER_INTERVAL, start_foreach_batch

RECEIVED_HOUR_COLUMN = "received_hour"


def build_dedup_table_spec(name: str, layer: str) -> TableSpec:
    """Build the spec of a target table for :func:`append_new_events`."""
    return TableSpec(
        name, layer, partition_by=(RECEIVED_HOUR_COLUMN,), takes_appends=True
    )


UNIQUE_EVENTS = build_dedup_table_spec("stream_unique_events", "silver")


def with_received_hour(events: DataFrame) -> DataFrame:
    """Add the partition column used by deduplicated event tables."""
    return events.withColumn(RECEIVED_HOUR_COLUMN, utc.time_key("received_at"))


def append_new_events(table: Table, events: DataFrame) -> Snapshot:
    """Deduplicate events by id and append those not already in the table. Replaying a batch adds no rows."""
    with kept_in_memory(events):
        existing_df = (
            table.snapshot()
            .restrict(
                RECEIVED_HOUR_COLUMN, get_partition_values(events, RECEIVED_HOUR_COLUMN)
            )
            .rows()
        )
        return table.append(
            events.dropDuplicates(["event_id"]).join(
                existing_df.select("event_id"), "event_id", "left_anti"
            )
        )


def start(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = PROCESSING_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Clean, classify and deduplicate live events, and append them to the unique events table."""
    cleaned_df = with_received_hour(
        silver.with_silver_timestamp(silver.clean_events(events))
    )
    table = warehouse.table(UNIQUE_EVENTS)
    table.create(cleaned_df.schema)
    return start_foreach_batch(
        cleaned_df,
        warehouse,
        UNIQUE_EVENTS,
        lambda batch_df, _: append_new_events(table, batch_df),
        every,
    )
