"""Gold layer: four KPI tables, each a single grouped aggregation over one silver table.

Building a list of metric expressions takes thousands of JVM calls, so each list is cached.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import bands, exact, alias_columns, scores, sketches

GOLD_TIMESTAMP_COLUMN = "_gold_timestamp"

NETWORK_KEY = ("event_date", "event_hour", "location", "network_type", "carrier")
SIGNAL_KEY = ("event_date", "event_hour", "locality", "network_type_clean")
SEGMENT_KEY = (
    "contract_type",
    "internet_service",
    "tenure_segment",
    "revenue_segment",
    "gender",
)
COHORT_KEY = ("contract_type", "internet_service", "payment_method", "tenure_segment")


def _avg_columns(*columns: str) -> dict[str, Column]:
    return {f"avg_{name}": exact.mean(name) for name in columns}


@cache
def _network_metrics() -> list[Column]:
    latency_percentiles = sketches.percentiles("latency_ms", (50, 95, 99))
    return alias_columns(
        **_avg_columns("download_mbps", "upload_mbps"),
        max_download_mbps=exact.rounded(F.max("download_mbps")),
        min_download_mbps=exact.rounded(F.min("download_mbps")),
        stddev_download_mbps=exact.deviation("download_mbps"),
        **_avg_columns("latency_ms"),
        p50_latency_ms=exact.rounded(latency_percentiles[0]),
        p95_latency_ms=exact.rounded(latency_percentiles[1]),
        p99_latency_ms=exact.rounded(latency_percentiles[2]),
        **_avg_columns("jitter_ms"),
        total_sessions=F.count("*"),
        dropped_connections=F.count_if("dropped_connection"),
        dropped_connection_rate_pct=exact.percent_where("dropped_connection"),
        **_avg_columns("data_usage_mb"),
        total_data_usage_mb=exact.total("data_usage_mb"),
        **_avg_columns("network_quality_index", "video_quality_score"),
        vonr_penetration_pct=exact.percent_where("vonr_enabled_bool"),
        # device_model has low cardinality. count_distinct would first shuffle all the other metrics by model.
        unique_devices=F.size(F.collect_set("device_model")).cast("long"),
    )


def network_kpis(sessions: DataFrame) -> DataFrame:
    """Compute throughput, latency, drops and a health score per hour, location, network type and carrier."""
    # Use the rounded metrics so the score can be reproduced from the output row.
    health_score = scores.network_health_score(
        "avg_latency_ms",
        "avg_download_mbps",
        "dropped_connection_rate_pct",
        "avg_network_quality_index",
    )
    return (
        sessions.groupBy(*NETWORK_KEY)
        .agg(*_network_metrics())
        .withColumn("network_health_score", health_score)
    )


@cache
def _signal_metrics() -> list[Column]:
    category = F.col("signal_category")
    return alias_columns(
        **_avg_columns("signal_strength_dbm"),
        max_signal_strength_dbm=exact.rounded(F.max("signal_strength_dbm")),
        min_signal_strength_dbm=exact.rounded(F.min("signal_strength_dbm")),
        **_avg_columns(
            "signal_quality_pct", "throughput_mbps", "latency_ms", "signal_score"
        ),
        measurement_count=F.count("*"),
        **{
            f"pct_{label.lower()}_signal": exact.percent_where(category == label)
            for label in bands.signal_category.labels
        },
        **_avg_columns("bb60c_dbm", "srsran_dbm", "bladerfxa9_dbm"),
    )


def signal_quality(readings: DataFrame) -> DataFrame:
    """Compute signal strength, category percentages and instrument means per hour, locality and network generation."""
    return readings.groupBy(*SIGNAL_KEY).agg(*_signal_metrics())


@cache
def _segment_metrics() -> list[Column]:
    return alias_columns(
        customer_count=F.count("*"),
        **_avg_columns("monthly_charges"),
        total_monthly_revenue=exact.total("monthly_charges"),
        **_avg_columns("total_charges", "clv"),
        total_clv=exact.total("clv"),
        churned_customers=F.count_if("churn"),
        churn_rate_pct=exact.percent_where("churn"),
        retention_rate_pct=exact.percent_where(~F.col("churn").eqNullSafe(True)),
        **_avg_columns("tenure_months"),
        pct_streaming_tv=exact.percent_where("streaming_tv"),
        pct_tech_support=exact.percent_where("tech_support"),
        **_avg_columns("churn_risk_score"),
    )


def customer_experience(customers: DataFrame) -> DataFrame:
    """Aggregate revenue, churn, retention and service adoption by customer segment."""
    return customers.groupBy(*SEGMENT_KEY).agg(*_segment_metrics())


@cache
def _cohort_metrics() -> list[Column]:
    return alias_columns(
        total_customers=F.count("*"),
        churned=F.count_if("churn"),
        **_avg_columns("monthly_charges", "tenure_months", "clv"),
        churn_rate_pct=exact.percent_where("churn"),
        avg_risk_score=exact.mean("churn_risk_score"),
        senior_count=F.count_if("senior_citizen"),
        with_partner_count=F.count_if("partner"),
        paperless_count=F.count_if("paperless_billing"),
    )


def churn_analysis(customers: DataFrame) -> DataFrame:
    """Aggregate churn by cohort (contract, service, payment method and tenure) and assign a risk tier."""
    cohorts_df = customers.groupBy(*COHORT_KEY).agg(*_cohort_metrics())
    return cohorts_df.withColumn(
        "churn_risk_tier", bands.churn_risk_tier("churn_rate_pct")
    )


def with_gold_timestamp(df: DataFrame) -> DataFrame:
    """Add a timestamp column recording when the rows were aggregated."""
    return df.withColumn(GOLD_TIMESTAMP_COLUMN, F.current_timestamp())


def compute_headline_kpis(
    hourly_kpis_df: DataFrame, cohorts_df: DataFrame
) -> DataFrame:
    """Compute the single row of all-time network and churn KPIs reported at the end of a gold build."""
    # After the union, each table's rows are null in the other's columns, and aggregates ignore nulls.
    return hourly_kpis_df.unionByName(cohorts_df, allowMissingColumns=True).agg(
        *alias_columns(
            overall_avg_download_mbps=exact.mean("avg_download_mbps", places=1),
            overall_avg_latency_ms=exact.mean("avg_latency_ms", places=1),
            avg_dropped_conn_pct=exact.mean("dropped_connection_rate_pct"),
            avg_nqi=exact.mean("avg_network_quality_index"),
            overall_churn_rate_pct=exact.percent(
                F.sum("churned"), F.sum("total_customers")
            ),
            overall_arpu=exact.mean("avg_monthly_charges"),
            overall_avg_clv=exact.mean("avg_clv"),
        )
    )
