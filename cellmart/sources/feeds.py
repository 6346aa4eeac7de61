"""Feed definitions and explicit schemas for the operator's exports. Schemas are never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cellmart.sources.folders import MAX_BATCH_BYTES, create_file_stream_reader

STRING = StringType()
DOUBLE = DoubleType()
INTEGER = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A source dataset, defined by its name in the input directory and its schema in file column order."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return self.schema.fieldNames()

    def read_parquet(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the feed from ``<folder>/<name>.parquet``, which may be a file or a directory."""
        return spark.read.schema(self.schema).parquet(f"{folder}/{self.name}.parquet")

    def watch_parquet(
        self, spark: SparkSession, inbox: str, batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Stream the feed from Parquet files that arrive in ``inbox`` or its subdirectories."""
        return (
            create_file_stream_reader(spark, batch_bytes)
            .schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(inbox)
        )


_SESSION_COLUMNS = dict(
    timestamp_raw=STRING,
    location=STRING,
    signal_strength_dbm=DOUBLE,
    download_mbps=DOUBLE,
    upload_mbps=DOUBLE,
    latency_ms=DOUBLE,
    jitter_ms=DOUBLE,
    network_type=STRING,
    device_model=STRING,
    carrier=STRING,
    band=STRING,
    battery_pct=DOUBLE,
    temperature_c=DOUBLE,
    connected_duration_min=DOUBLE,
    handover_count=INTEGER,
    data_usage_mb=DOUBLE,
    video_quality_score=INTEGER,
    vonr_enabled=STRING,
    congestion_level=STRING,
    ping_ms=DOUBLE,
    dropped_connection=STRING,
)

_SUBSCRIBER_COLUMNS = dict(
    customer_id=STRING,
    gender=STRING,
    senior_citizen=INTEGER,
    partner=STRING,
    dependents=STRING,
    tenure_months=INTEGER,
    phone_service=STRING,
    multiple_lines=STRING,
    internet_service=STRING,
    online_security=STRING,
    online_backup=STRING,
    device_protection=STRING,
    tech_support=STRING,
    streaming_tv=STRING,
    streaming_movies=STRING,
    contract_type=STRING,
    paperless_billing=STRING,
    payment_method=STRING,
    monthly_charges=DOUBLE,
    total_charges=STRING,
    churn=STRING,
)

# One row per data session. Incremental exports add the customer's Net Promoter Score.
NETWORK_SESSIONS = Feed("network_sessions", build_schema(**_SESSION_COLUMNS))
SESSION_INCREMENTS = Feed(
    "session_increments", build_schema(**_SESSION_COLUMNS, nps_score=DOUBLE)
)

# One row per drive-test measurement; the last three columns hold per-instrument readings.
SIGNAL_READINGS = Feed(
    "signal_readings",
    build_schema(
        timestamp_raw=STRING,
        locality=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        signal_strength_dbm=DOUBLE,
        signal_quality_pct=DOUBLE,
        throughput_mbps=DOUBLE,
        latency_ms=DOUBLE,
        network_type=STRING,
        bb60c_dbm=DOUBLE,
        srsran_dbm=DOUBLE,
        bladerfxa9_dbm=DOUBLE,
    ),
)

# The current billing export and its historical month-end snapshots.
SUBSCRIBERS = Feed("subscribers", build_schema(**_SUBSCRIBER_COLUMNS))
SUBSCRIBER_SNAPSHOTS = Feed(
    "subscriber_snapshots", build_schema(snapshot_date=DATE, **_SUBSCRIBER_COLUMNS)
)

# Account changes made since the billing export. A change may be delivered more than once.
SUBSCRIBER_UPDATES = Feed(
    "subscriber_updates",
    build_schema(
        update_id=LONG,
        batch_no=INTEGER,
        changed_at=TIMESTAMP,
        customer_id=STRING,
        contract_type=STRING,
        monthly_charges=DOUBLE,
        churn=BOOLEAN,
        update_source=STRING,
    ),
)

# Live session telemetry. Redelivered messages are exact duplicates, including received_at.
NETWORK_EVENTS = Feed(
    "network_events",
    build_schema(
        event_id=LONG,
        event_timestamp=TIMESTAMP,
        received_at=TIMESTAMP,
        location=STRING,
        network_type=STRING,
        carrier=STRING,
        device_model=STRING,
        congestion_level=STRING,
        band=STRING,
        signal_strength_dbm=DOUBLE,
        download_mbps=DOUBLE,
        upload_mbps=DOUBLE,
        latency_ms=DOUBLE,
        jitter_ms=DOUBLE,
        ping_ms=DOUBLE,
        dropped_connection=BOOLEAN,
        vonr_enabled=BOOLEAN,
        battery_pct=DOUBLE,
        temperature_c=DOUBLE,
        connected_duration_min=DOUBLE,
        handover_count=INTEGER,
        data_usage_mb=DOUBLE,
        video_quality_score=INTEGER,
    ),
)

# Service address history. Each change of address or carrier adds a row.
SUBSCRIBER_HOMES = Feed(
    "subscriber_homes",
    build_schema(
        home_id=LONG,
        customer_id=STRING,
        valid_from=DATE,
        location=STRING,
        carrier=STRING,
    ),
)

# The inventory of radio cells.
CELL_SITES = Feed(
    "cell_sites",
    build_schema(
        cell_id=STRING,
        location=STRING,
        city=STRING,
        region=STRING,
        country=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        network_type=STRING,
        carrier=STRING,
        band=STRING,
    ),
)

# Reference data for known device models.
DEVICE_CATALOG = Feed(
    "device_catalog",
    build_schema(
        device_model=STRING,
        manufacturer=STRING,
        os_type=STRING,
        vonr_capable=BOOLEAN,
        max_band_5g=STRING,
    ),
)
