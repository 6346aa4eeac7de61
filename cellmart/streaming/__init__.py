"""Streaming jobs. Each has its own checkpoint and can be restarted without losing or duplicating rows.

Every ``start`` function takes ``every``, the trigger interval, such as '10 seconds'. With
``TRIGGER_AVAILABLE_NOW`` instead, the query processes all available data and then terminates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellmart.jobs import layout
from cellmart.sources.table import Table, TableSpec
from cellmart.sources.warehouse import Warehouse

TRIGGER_AVAILABLE_NOW = None
TRIGGER_IMMEDIATE = "0 seconds"
INGESTION_TRIGGER_INTERVAL = "10 seconds"
PROCESSING_TRIGGER_INTERVAL = "30 seconds"

# Number of micro-batches between small-file compactions in a foreachBatch sink.
BATCHES_PER_COMPACTION = 50

# Table property that holds the id of the last committed micro-batch.
LAST_BATCH_PROPERTY = "stream_batch"


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Configure a writer with a processing-time or available-now trigger."""
    return (
        writer.trigger(availableNow=True)
        if every is TRIGGER_AVAILABLE_NOW
        else writer.trigger(processingTime=every)
    )


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, spec: TableSpec, every: str | None
) -> StreamingQuery:
    named_writer = writer.queryName(f"{warehouse.database}.{spec.name}")
    return with_trigger(
        named_writer.option("checkpointLocation", warehouse.checkpoint(spec)), every
    ).start()


def start_file_sink(
    rows: DataFrame, warehouse: Warehouse, spec: TableSpec, every: str | None
) -> StreamingQuery:
    """Append a stream to a directory through Spark's exactly-once file sink, which other streams can read."""
    writer = rows.writeStream.format("parquet").option("path", warehouse.path(spec))
    return _start_query(writer.partitionBy(*spec.partition_by), warehouse, spec, every)


def start_foreach_batch(
    rows: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    serves: TableSpec | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its id. It must be idempotent, as the last batch can be replayed.

    After each batch, the latest snapshot of the ``serves`` table (by default ``spec``) is registered in the catalog.
    """
    serving_table = warehouse.table(serves or spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if spec.takes_appends and (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            layout.compact(warehouse.table(spec))
        warehouse.register(serving_table.snapshot())

    return _start_query(
        rows.writeStream.foreachBatch(process_batch), warehouse, spec, every
    )


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether a batch is not yet committed to a table. Only the last batch can be replayed after a restart."""
    last_batch_id = table.snapshot().notes.get(LAST_BATCH_PROPERTY, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.spec.name} holds batch {last_batch_id}, but its stream's checkpoint is at {batch_id}"
        )
    return batch_id > last_batch_id
