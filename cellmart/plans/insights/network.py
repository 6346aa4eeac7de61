"""Network performance analytics. Every function takes the silver sessions DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import bands, alias_columns, sketches
from cellmart.plans.insights import rate_pct, ratio_to_baseline

# Industry latency targets for 5G broadband, in milliseconds.
BENCHMARK_P50_MS = 10
BENCHMARK_P99_MS = 30

# Heavy maintenance is normally done from 01:00 to 05:00.
DEFAULT_MAINTENANCE_START_HOUR = 1
MAINTENANCE_HOURS = 4

# The z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96


def _with_generation(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("generation", bands.generation("network_type"))


def _filter_5g_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(bands.generation("network_type") == "5G")


def by_daypart(sessions: DataFrame) -> DataFrame:
    """Aggregate performance by daypart, with latency relative to night and drop rate relative to morning."""
    metrics = alias_columns(
        sessions=F.count("*"),
        avg_latency_ms=F.avg("latency_ms"),
        avg_nqi=F.avg("network_quality_index"),
        drop_rate_pct=rate_pct("dropped_connection"),
    )
    ratios = {
        "latency_vs_night": ratio_to_baseline(
            "avg_latency_ms", F.col("daypart") == "night"
        ),
        "drops_vs_morning": ratio_to_baseline(
            "drop_rate_pct", F.col("daypart") == "morning"
        ),
    }
    return (
        sessions.groupBy(bands.daypart("event_hour").alias("daypart"))
        .agg(*metrics)
        .withColumns(ratios)
    )


def generations_compared(sessions: DataFrame) -> DataFrame:
    """Compare 5G with 4G per location and overall. The overall rows have a null location."""
    generation = F.col("generation")
    metrics = alias_columns(
        sessions=F.count("*"),
        avg_download_mbps=F.avg("download_mbps"),
        avg_latency_ms=F.avg("latency_ms"),
        avg_nqi=F.avg("network_quality_index"),
        drop_rate_pct=rate_pct("dropped_connection"),
    )
    ratio_metrics = {
        "download": "avg_download_mbps",
        "latency": "avg_latency_ms",
        "drop": "drop_rate_pct",
    }
    ratios = {
        f"{name}_ratio": F.when(
            generation == "5G",
            ratio_to_baseline(metric, generation == "4G/LTE", "location"),
        )
        for name, metric in ratio_metrics.items()
    }
    return (
        _with_generation(sessions)
        .filter(generation.isin("5G", "4G/LTE"))
        .groupingSets(
            [["location", "generation"], ["generation"]], "location", "generation"
        )
        .agg(*metrics)
        .withColumns(ratios)
    )


def by_congestion(sessions: DataFrame) -> DataFrame:
    """Aggregate latency, jitter and drop rate by generation and congestion level, with latency relative to 'Low'."""
    metrics = alias_columns(
        sessions=F.count("*"),
        avg_latency_ms=F.avg("latency_ms"),
        avg_jitter_ms=F.avg("jitter_ms"),
        drop_rate_pct=rate_pct("dropped_connection"),
    )
    congestion_stats = (
        _with_generation(sessions)
        .groupBy("generation", "congestion_level")
        .agg(*metrics)
    )
    is_low = F.col("congestion_level") == "Low"
    return congestion_stats.withColumn(
        "latency_vs_low", ratio_to_baseline("avg_latency_ms", is_low, "generation")
    )


def vonr_penetration(sessions: DataFrame) -> DataFrame:
    """Compute the percentage of 5G sessions with VoNR (voice over 5G) enabled, per day and carrier."""
    metrics = alias_columns(
        sessions_5g=F.count("*"),
        vonr_sessions=F.count_if("vonr_enabled_bool"),
        vonr_penetration_pct=rate_pct("vonr_enabled_bool"),
    )
    return _filter_5g_sessions(sessions).groupBy("event_date", "carrier").agg(*metrics)


def latency_benchmark(sessions: DataFrame) -> DataFrame:
    """Compare median and tail 5G latency with industry targets, per location and carrier."""
    percentiles = sketches.percentiles("latency_ms", (50, 95, 99))
    metrics = alias_columns(
        sessions=F.count("*"),
        p50_latency_ms=percentiles[0],
        p95_latency_ms=percentiles[1],
        p99_latency_ms=percentiles[2],
        meets_benchmark=(percentiles[0] < BENCHMARK_P50_MS)
        & (percentiles[2] < BENCHMARK_P99_MS),
    )
    return _filter_5g_sessions(sessions).groupBy("location", "carrier").agg(*metrics)


def drop_rate_benchmark(sessions: DataFrame) -> DataFrame:
    """Grade the drop rate per location and carrier against industry thresholds.

    Small samples are noisy: one drop in ten sessions is a poor rate but weak evidence. ``surely_poor``
    therefore requires the lower bound of the 95% Wilson score interval (Wilson, 1927) to be poor too.
    """
    drop_stats = sessions.groupBy("location", "carrier").agg(
        *alias_columns(
            sessions=F.count("*"),
            dropped_connections=F.count_if("dropped_connection"),
            drop_rate_pct=rate_pct("dropped_connection"),
        )
    )
    total = F.col("sessions")
    dropped = F.col("dropped_connections").cast("double")
    margin = _Z_95 * F.sqrt(dropped * (total - dropped) / total + _Z_95**2 / 4)
    # Wilson lower bound, with the square root in the denominator to avoid catastrophic cancellation.
    lower_bound = 100 * dropped * dropped / (total * (dropped + _Z_95**2 / 2 + margin))
    return drop_stats.withColumns(
        {
            "grade": bands.drop_rate_grade("drop_rate_pct"),
            "at_least_pct": lower_bound,
            "surely_poor": lower_bound > bands.PROBLEM_DROP_RATE_ABOVE,
        }
    )


def maintenance_windows(
    sessions: DataFrame, hours: int = MAINTENANCE_HOURS
) -> DataFrame:
    """Find the window with the fewest sessions per location and compare it with the default maintenance window.

    Windows can wrap around midnight. Ties are broken by the earliest UTC start hour.
    """
    if not 1 <= hours <= 24:
        raise ValueError("a maintenance window lasts 1 to 24 hours")
    hourly_counts = sessions.groupBy("location", "event_hour").count()
    # collect_list is bounded: each location has at most 24 rows here.
    by_hour = F.map_from_entries(F.collect_list(F.struct("event_hour", "count")))
    traffic = hourly_counts.groupBy("location").agg(
        *alias_columns(sessions=F.sum("count"), by_hour=by_hour)
    )

    def count_window_sessions(start_hour: Column) -> Column:
        counts = (
            F.try_element_at("by_hour", (start_hour + offset) % 24)
            for offset in range(hours)
        )
        return sum(map(F.zeroifnull, counts), F.lit(0))

    def build_window(start_hour: Column) -> Column:
        return F.struct(
            *alias_columns(sessions=count_window_sessions(start_hour), start=start_hour)
        )

    best_window = F.col("quietest")
    return traffic.withColumn(
        "quietest",
        F.array_min(F.transform(F.sequence(F.lit(0), F.lit(23)), build_window)),
    ).select(
        "location",
        "sessions",
        *alias_columns(
            start_hour=best_window["start"],
            window_sessions=best_window["sessions"],
            pct_of_sessions=best_window["sessions"] * 100.0 / F.col("sessions"),
            usual_window_sessions=count_window_sessions(
                F.lit(DEFAULT_MAINTENANCE_START_HOUR)
            ),
        ),
    )


def jitter_curve(sessions: DataFrame) -> DataFrame:
    """Compute jitter percentiles 1 to 99 per generation and carrier."""
    group_keys = ("generation", "carrier")
    sessions_with_jitter = _with_generation(sessions).dropna(subset="jitter_ms")
    curves = sessions_with_jitter.groupBy(*group_keys).agg(
        *alias_columns(
            sessions=F.count("*"),
            curve=sketches.percentiles("jitter_ms", range(1, 100)),
        )
    )
    points = curves.select(
        *group_keys, "sessions", F.posexplode("curve").alias("position", "jitter_ms")
    )
    return points.select(
        *group_keys,
        (F.col("position") + 1).alias("percentile"),
        "sessions",
        "jitter_ms",
    )


def daily_and_monthly_kpis(sessions: DataFrame) -> DataFrame:
    """Compute daily and monthly KPIs. Tail latency and distinct device counts cannot be rolled up from hourly rows."""
    periods = F.array(
        F.struct(*alias_columns(grain=F.lit("day"), period="event_date")),
        F.struct(
            *alias_columns(
                grain=F.lit("month"),
                period=F.substring("event_date", 1, len("yyyy-MM")),
            )
        ),
    )
    metrics = alias_columns(
        total_sessions=F.count("*"),
        dropped_connections=F.count_if("dropped_connection"),
        avg_download_mbps=F.avg("download_mbps"),
        avg_latency_ms=F.avg("latency_ms"),
        p95_latency_ms=sketches.percentiles("latency_ms", [95])[0],
        unique_devices=sketches.estimate_distinct_count("device_model"),
    )
    return (
        sessions.select("*", F.inline(periods))
        .groupBy("grain", "period", "location", "network_type")
        .agg(*metrics)
    )
