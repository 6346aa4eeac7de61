"""Signal dashboard datasets, built from the hourly signal quality table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import bands, exact, alias_columns
from cellmart.functions.exact import to_fixed_point, mean
from cellmart.plans.dashboards import sort_descending

_HOURLY_LOCATION_KEY = ("event_date", "event_hour", "location", "network_type")


def _align_with_network_dashboard(quality: DataFrame) -> DataFrame:
    """Rename the location and network type columns to match the network dashboard, so both can share filters."""
    return quality.withColumnsRenamed(
        {"locality": "location", "network_type_clean": "network_type"}
    )


def _avg_acceptable_signal_pct(places: int) -> Column:
    return mean(
        exact.quotient(
            to_fixed_point("pct_excellent_signal") + to_fixed_point("pct_good_signal")
        ),
        places,
    )


def scatter(quality: DataFrame) -> DataFrame:
    """Return signal strength versus throughput per location and hour, strongest signal first."""
    points_df = _align_with_network_dashboard(quality).select(
        *_HOURLY_LOCATION_KEY,
        *alias_columns(
            signal_strength_dbm="avg_signal_strength_dbm",
            throughput_mbps="avg_throughput_mbps",
        ),
        "avg_latency_ms",
        "measurement_count",
        bands.signal_category("avg_signal_strength_dbm").alias("signal_category"),
    )
    return sort_descending(points_df, "signal_strength_dbm", _HOURLY_LOCATION_KEY)


def distribution(quality: DataFrame) -> DataFrame:
    """Return signal category percentages per location and hour, highest signal score first."""
    pct_cols = (f"pct_{label.lower()}_signal" for label in bands.signal_category.labels)
    distribution_df = _align_with_network_dashboard(quality).select(
        *_HOURLY_LOCATION_KEY, *pct_cols, "avg_signal_score", "measurement_count"
    )
    return sort_descending(distribution_df, "avg_signal_score", _HOURLY_LOCATION_KEY)


def over_time(quality: DataFrame) -> DataFrame:
    """Aggregate signal strength and the percentage of Good or Excellent readings by day and network generation."""
    group_cols = ("event_date", "network_type")
    metrics = alias_columns(
        avg_signal_dbm=mean("avg_signal_strength_dbm"),
        avg_signal_score=mean("avg_signal_score"),
        pct_acceptable_signal=_avg_acceptable_signal_pct(places=2),
        total_measurements=F.sum("measurement_count"),
    )
    return (
        _align_with_network_dashboard(quality)
        .groupBy(*group_cols)
        .agg(*metrics)
        .orderBy(*group_cols)
    )


def throughput_by_range(quality: DataFrame) -> DataFrame:
    """Aggregate throughput and latency by signal range, binning on each location's hourly mean strength."""
    metrics = alias_columns(
        avg_throughput_mbps=mean("avg_throughput_mbps"),
        avg_latency_ms=mean("avg_latency_ms"),
        location_count=F.count("*"),
        total_samples=F.sum("measurement_count"),
    )
    grouped = quality.groupBy(
        bands.signal_range("avg_signal_strength_dbm").alias("signal_category")
    )
    return sort_descending(
        grouped.agg(*metrics), "avg_throughput_mbps", ["signal_category"]
    )


def instruments(quality: DataFrame) -> DataFrame:
    """Compare BB60C and srsRAN per location and hour, largest delta first. Skip rows where either is off (reads 0)."""
    both_active = (F.col("avg_bb60c_dbm") != 0) & (F.col("avg_srsran_dbm") != 0)
    abs_delta = exact.quotient(
        F.abs(to_fixed_point("avg_bb60c_dbm") - to_fixed_point("avg_srsran_dbm"))
    )
    comparison_df = _align_with_network_dashboard(quality.filter(both_active)).select(
        *_HOURLY_LOCATION_KEY,
        F.col("avg_signal_strength_dbm").alias("composite_signal"),
        "avg_bb60c_dbm",
        "avg_srsran_dbm",
        "avg_bladerfxa9_dbm",
        abs_delta.alias("delta_bb60c_srsran"),
    )
    return sort_descending(comparison_df, "delta_bb60c_srsran", _HOURLY_LOCATION_KEY)


def summary(quality: DataFrame) -> DataFrame:
    """Return a single row of network-wide signal KPIs."""
    return quality.agg(
        *alias_columns(
            fleet_avg_signal_dbm=mean("avg_signal_strength_dbm", places=1),
            fleet_avg_signal_score=mean("avg_signal_score", places=1),
            pct_good_or_better=_avg_acceptable_signal_pct(places=1),
            pct_poor_signal=mean("pct_poor_signal"),
            total_measurements=F.sum("measurement_count"),
            unique_locations=F.count_distinct("locality"),
        )
    )
