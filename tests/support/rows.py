"""Builders for valid synthetic export rows. Tests override only the fields they need."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cellmart.sources.feeds import Feed

Row = dict[str, Any]

NOON = datetime(2025, 5, 28, 12, tzinfo=UTC)

_CONNECTION_DEFAULTS = dict(
    location="Northgate",
    network_type="5G",
    carrier="Aircall",
    device_model="Pebble 3",
    congestion_level="Low",
    band="n78",
    signal_strength_dbm=-85.0,
    download_mbps=200.0,
    upload_mbps=20.0,
    latency_ms=20.0,
    jitter_ms=2.0,
    ping_ms=30.0,
    battery_pct=50.0,
    temperature_c=30.0,
    connected_duration_min=10.0,
    handover_count=1,
    data_usage_mb=100.0,
    video_quality_score=4,
)


def minutes_after_noon(minutes: float) -> datetime:
    """Return a timestamp offset from noon on the default test date."""
    return NOON + timedelta(minutes=minutes)


def format_export_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as it appears in the exports."""
    return timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")


def session(at: datetime = NOON, **changes: Any) -> Row:
    """Build a raw data session row."""
    flags = dict(vonr_enabled="True", dropped_connection="False")
    return (
        dict(_CONNECTION_DEFAULTS, timestamp_raw=format_export_timestamp(at), **flags)
        | changes
    )


def event(event_id: int, at: datetime = NOON, **changes: Any) -> Row:
    """Build a streaming event row whose arrival time defaults to its event time."""
    flags = dict(vonr_enabled=True, dropped_connection=False)
    return (
        dict(
            _CONNECTION_DEFAULTS,
            event_id=event_id,
            event_timestamp=at,
            received_at=at,
            **flags,
        )
        | changes
    )


def reading(at: datetime = NOON, **changes: Any) -> Row:
    """Build a raw drive-test measurement row."""
    defaults = dict(
        timestamp_raw=format_export_timestamp(at),
        locality="Northgate",
        latitude=40.5,
        longitude=-74.5,
        signal_strength_dbm=-85.0,
        signal_quality_pct=60.0,
        throughput_mbps=50.0,
        latency_ms=40.0,
        network_type="5G",
        bb60c_dbm=-84.0,
        srsran_dbm=-86.0,
        bladerfxa9_dbm=0.0,
    )
    return defaults | changes


def subscriber(customer_id: str | None, **changes: Any) -> Row:
    """Build a raw subscriber billing row."""
    add_ons = (
        "online_security",
        "online_backup",
        "device_protection",
        "streaming_tv",
        "streaming_movies",
    )
    defaults = dict(
        dict.fromkeys(
            [
                *add_ons,
                "tech_support",
                "partner",
                "dependents",
                "multiple_lines",
                "churn",
            ],
            "No",
        ),
        customer_id=customer_id,
        gender="Female",
        senior_citizen=0,
        tenure_months=12,
        phone_service="Yes",
        internet_service="DSL",
        contract_type="One year",
        paperless_billing="Yes",
        payment_method="Direct debit",
        monthly_charges=50.0,
        total_charges="600.00",
    )
    return defaults | changes


def update(update_id: int, customer_id: str | None, **changes: Any) -> Row:
    """Build an account update row."""
    defaults = dict(
        batch_no=1,
        changed_at=NOON,
        contract_type="Two year",
        monthly_charges=40.0,
        churn=False,
    )
    return dict(defaults, update_id=update_id, customer_id=customer_id) | changes


def home(
    home_id: int,
    customer_id: str,
    valid_from: date,
    location: str,
    carrier: str | None = "Aircall",
) -> Row:
    """Build a customer home registration row."""
    return dict(
        home_id=home_id,
        customer_id=customer_id,
        valid_from=valid_from,
        location=location,
        carrier=carrier,
    )


def to_arrow_table(feed: Feed, rows: Iterable[Row]) -> pa.Table:
    """Convert rows to an Arrow table with the feed's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(feed.schema))


def frame(spark: SparkSession, feed: Feed, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame from rows using the feed's schema."""
    return spark.createDataFrame(to_arrow_table(feed, rows), feed.schema)


def write_parquet(path: Path, feed: Feed, rows: Iterable[Row]) -> None:
    """Write feed rows to Parquet atomically, so that a streaming reader never sees a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pyarrow.parquet.write_table(to_arrow_table(feed, rows), temp_path)
    temp_path.rename(path)


def write_csv(path: Path, feed: Feed, rows: Iterable[Row]) -> str:
    """Write feed rows to a CSV file with a header, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.csv.write_csv(to_arrow_table(feed, rows), path)
    return str(path)
