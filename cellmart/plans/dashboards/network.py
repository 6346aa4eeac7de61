"""Network dashboard datasets, built from the hourly network KPIs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.functions.exact import mean
from cellmart.plans.dashboards import TOP_N, sort_descending
from cellmart.plans.gold import NETWORK_KEY

LOOKBACK_DAYS = 30

# Network types for which VoNR (voice over 5G) adoption is tracked.
VONR_NETWORK_TYPES = ("5G", "5G NSA")

_SERVICE_KEY = ("location", "network_type", "carrier")
_DATE_NETWORK_TYPE_KEY = ("event_date", "network_type")


def get_lookback_start_date(as_of: date) -> date:
    """Return the first date of the lookback window."""
    return as_of - timedelta(LOOKBACK_DAYS)


def recent(kpis: DataFrame, as_of: date) -> DataFrame:
    """Keep rows on or after the lookback start date. Dates are compared as strings to allow partition pruning."""
    return kpis.filter(
        F.col("event_date") >= get_lookback_start_date(as_of).isoformat()
    )


def latency_series(kpis: DataFrame, as_of: date) -> DataFrame:
    """Return recent hourly mean, p95 and p99 latency, with a datetime label for the time axis."""
    datetime_label = F.concat(
        "event_date",
        F.lit(" "),
        F.lpad(F.col("event_hour").cast("string"), 2, "0"),
        F.lit(":00"),
    )
    latency_cols = ("avg_latency_ms", "p95_latency_ms", "p99_latency_ms")
    series_df = recent(kpis, as_of).select(
        "event_date",
        "event_hour",
        datetime_label.alias("datetime_label"),
        *_SERVICE_KEY,
        *latency_cols,
    )
    return series_df.orderBy(*NETWORK_KEY)


def throughput(kpis: DataFrame, as_of: date) -> DataFrame:
    """Aggregate recent throughput and data volume by day and network type."""
    metrics = alias_columns(
        avg_download_mbps=mean("avg_download_mbps"),
        avg_upload_mbps=mean("avg_upload_mbps"),
        peak_download_mbps=F.max("max_download_mbps"),
        avg_total_data_mb=mean("total_data_usage_mb"),
    )
    return (
        recent(kpis, as_of)
        .groupBy(*_DATE_NETWORK_TYPE_KEY)
        .agg(*metrics)
        .orderBy(*_DATE_NETWORK_TYPE_KEY)
    )


def drops(kpis: DataFrame, as_of: date) -> DataFrame:
    """Aggregate recent drop rate and jitter by location, network type and carrier, highest drop rate first."""
    metrics = alias_columns(
        avg_drop_rate_pct=mean("dropped_connection_rate_pct"),
        total_drops=F.sum("dropped_connections"),
        total_sessions=F.sum("total_sessions"),
        avg_jitter_ms=mean("avg_jitter_ms"),
    )
    return sort_descending(
        recent(kpis, as_of).groupBy(*_SERVICE_KEY).agg(*metrics),
        "avg_drop_rate_pct",
        _SERVICE_KEY,
    )


def healthiest(kpis: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the top combinations of location, network type and carrier by average health score."""
    metrics = alias_columns(
        avg_health_score=mean("network_health_score"),
        avg_nqi=mean("avg_network_quality_index"),
        avg_download=mean("avg_download_mbps"),
        avg_latency=mean("avg_latency_ms"),
        avg_drop_rate=mean("dropped_connection_rate_pct"),
    )
    return sort_descending(
        kpis.groupBy(*_SERVICE_KEY).agg(*metrics), "avg_health_score", _SERVICE_KEY
    ).limit(top)


def by_hour_of_day(kpis: DataFrame) -> DataFrame:
    """Aggregate performance by hour of day (UTC)."""
    metrics = alias_columns(
        avg_latency_ms=mean("avg_latency_ms"),
        avg_download_mbps=mean("avg_download_mbps"),
        avg_drop_rate=mean("dropped_connection_rate_pct"),
        total_sessions=F.sum("total_sessions"),
        avg_nqi=mean("avg_network_quality_index"),
    )
    return (
        kpis.groupBy(F.col("event_hour").alias("hour_of_day"))
        .agg(*metrics)
        .orderBy("hour_of_day")
    )


def carriers(kpis: DataFrame, as_of: date) -> DataFrame:
    """Aggregate recent performance by carrier and network type, highest download speed first."""
    group_cols = ("carrier", "network_type")
    metrics = alias_columns(
        avg_download_mbps=mean("avg_download_mbps"),
        avg_latency_ms=mean("avg_latency_ms"),
        avg_drop_rate_pct=mean("dropped_connection_rate_pct"),
        vonr_penetration_pct=mean("vonr_penetration_pct"),
        avg_video_quality=mean("avg_video_quality_score"),
        total_sessions=F.sum("total_sessions"),
    )
    return sort_descending(
        recent(kpis, as_of).groupBy(*group_cols).agg(*metrics),
        "avg_download_mbps",
        group_cols,
    )


def vonr_adoption(kpis: DataFrame) -> DataFrame:
    """Compute daily VoNR penetration per 5G network type."""
    metrics = alias_columns(
        vonr_penetration_pct=mean("vonr_penetration_pct"),
        total_sessions=F.sum("total_sessions"),
    )
    vonr_df = kpis.filter(F.col("network_type").isin(*VONR_NETWORK_TYPES))
    return (
        vonr_df.groupBy(*_DATE_NETWORK_TYPE_KEY)
        .agg(*metrics)
        .orderBy(*_DATE_NETWORK_TYPE_KEY)
    )


def summary(kpis: DataFrame, as_of: date) -> DataFrame:
    """Return a single row of recent network-wide KPIs."""
    return recent(kpis, as_of).agg(
        *alias_columns(
            fleet_avg_download_mbps=mean("avg_download_mbps", places=1),
            fleet_avg_latency_ms=mean("avg_latency_ms", places=1),
            fleet_drop_rate_pct=mean("dropped_connection_rate_pct"),
            fleet_avg_nqi=mean("avg_network_quality_index"),
            total_sessions=F.sum("total_sessions"),
            locations_monitored=F.count_distinct("location"),
            carriers_tracked=F.count_distinct("carrier"),
        )
    )


def latency_by_location(kpis: DataFrame) -> DataFrame:
    """Compute the unrounded mean of hourly latencies per location."""
    return kpis.groupBy("location").agg(F.avg("avg_latency_ms").alias("avg_latency_ms"))
