"""Stateless streams: live events to bronze and silver, the monitoring feed, and CSV file ingestion."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from cellmart.functions import alias_columns, parsing, utc
from cellmart.plans import bronze, silver
from cellmart.sources import csv_files
from cellmart.sources.feeds import (
    DATE,
    BOOLEAN,
    NETWORK_EVENTS,
    SIGNAL_READINGS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from cellmart.sources.folders import Folder, create_file_stream_reader
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import (
    INGESTION_TRIGGER_INTERVAL,
    PROCESSING_TRIGGER_INTERVAL,
    TRIGGER_AVAILABLE_NOW,
    start_file_sink,
    with_trigger,
)

BRONZE_EVENTS = TableSpec("stream_bronze_events", "bronze")
SILVER_EVENTS = TableSpec("stream_silver_events", "silver")
MONITOR_FEED = TableSpec("stream_monitor_feed", "monitoring")
LANDED_READINGS = TableSpec(
    "stream_bronze_readings", "bronze", partition_by=("ingestion_date",)
)

SOURCE_LABEL = "live_network_events"

MONITORED_COLUMNS = (
    "event_timestamp",
    "location",
    "network_type",
    "download_mbps",
    "latency_ms",
    "dropped_connection",
)
PREVIEW_ROWS = 5

_SCHEMAS = {
    BRONZE_EVENTS: [*NETWORK_EVENTS.schema, *build_schema(_source=STRING)],
    SILVER_EVENTS: [
        *NETWORK_EVENTS.schema,
        *build_schema(
            signal_category=STRING, performance_tier=STRING, _silver_timestamp=TIMESTAMP
        ),
    ],
    MONITOR_FEED: [NETWORK_EVENTS.schema[name] for name in MONITORED_COLUMNS],
    LANDED_READINGS: [
        *SIGNAL_READINGS.schema,
        *build_schema(malformed=BOOLEAN, ingestion_date=DATE),
        *build_schema(
            _ingestion_timestamp=TIMESTAMP,
            _source_file=STRING,
            _batch_id=STRING,
            _layer=STRING,
        ),
    ],
}


def read(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the rows committed so far by one of this module's streams."""
    return warehouse.spark.read.schema(StructType(_SCHEMAS[spec])).parquet(
        warehouse.path(spec)
    )


def start_bronze(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = INGESTION_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append every live event to bronze, unchanged."""
    return start_file_sink(
        events.withColumn("_source", F.lit(SOURCE_LABEL)),
        warehouse,
        BRONZE_EVENTS,
        every,
    )


def start_silver(
    warehouse: Warehouse, every: str | None = PROCESSING_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Stream from the bronze table, classify its valid events and append them to silver.

    Each progress report includes the number of dropped events under the observed metric 'cleaning'.
    """
    invalid_count = F.count("*") - F.count_if(silver.is_valid_event())
    bronze_df = read_table_stream(warehouse, BRONZE_EVENTS).observe(
        "cleaning", invalid_count.alias("invalid_events")
    )
    return start_file_sink(
        silver.with_silver_timestamp(silver.clean_events(bronze_df)),
        warehouse,
        SILVER_EVENTS,
        every,
    )


def read_table_stream(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Stream the committed output of one of this module's queries. The writer need not have started yet."""
    # Create the metadata log directory up front so that Spark reads only committed files from the start.
    Folder(warehouse.spark, warehouse.path(spec)).make("_spark_metadata")
    return (
        create_file_stream_reader(warehouse.spark)
        .schema(StructType(_SCHEMAS[spec]))
        .parquet(warehouse.path(spec))
    )


class MedallionStreams(NamedTuple):
    """The bronze and silver streaming queries for the live feed."""

    bronze: StreamingQuery
    silver: StreamingQuery

    def stop(self) -> None:
        """Stop both queries."""
        self.bronze.stop()
        self.silver.stop()


def start(
    warehouse: Warehouse,
    events: DataFrame,
    bronze_every: str | None = INGESTION_TRIGGER_INTERVAL,
    silver_every: str | None = PROCESSING_TRIGGER_INTERVAL,
) -> MedallionStreams:
    """Start both queries. If bronze uses an available-now trigger, wait for it so that silver sees all its output."""
    bronze_query = start_bronze(warehouse, events, bronze_every)
    try:
        if bronze_every is TRIGGER_AVAILABLE_NOW:
            bronze_query.awaitTermination()
        return MedallionStreams(bronze_query, start_silver(warehouse, silver_every))
    except BaseException:
        bronze_query.stop()
        raise


def start_monitor(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = INGESTION_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Write the monitored columns of every event for operators. Stopping this query does not affect the others."""
    return start_file_sink(
        events.select(*MONITORED_COLUMNS), warehouse, MONITOR_FEED, every
    )


def start_preview(
    events: DataFrame, every: str | None = INGESTION_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Print the monitored columns for the first few rows of each micro-batch, untruncated."""
    writer = (
        events.select(*MONITORED_COLUMNS)
        .writeStream.format("console")
        .options(numRows=PREVIEW_ROWS, truncate=False)
    )
    return with_trigger(writer, every).start()


def start_csv_ingestion(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = INGESTION_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Ingest each drive-test file in ``landing_dir`` into bronze exactly once, with lineage columns."""
    raw_df = csv_files.read_with_malformed_flag(
        warehouse.spark, landing_dir, SIGNAL_READINGS, stream=True
    )
    lineage_df = bronze.with_lineage(raw_df, bronze.new_batch_id())
    bronze_df = lineage_df.withColumn(
        "ingestion_date", utc.date(bronze.INGESTION_TIMESTAMP_COLUMN)
    )
    return start_file_sink(bronze_df, warehouse, LANDED_READINGS, every)


def summarize_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return row counts and the signal strength range for each ingested drive-test file."""
    strength = parsing.finite("signal_strength_dbm")
    aggregations = alias_columns(
        row_count=F.count("*"),
        rows_with_strength=F.count(strength),
        min_strength_dbm=F.min(strength),
        max_strength_dbm=F.max(strength),
    )
    return (
        read(warehouse, LANDED_READINGS)
        .groupBy(csv_files.file_name().alias("file_name"))
        .agg(*aggregations)
    )
