"""Queries that build dashboard datasets, individually or as a full refresh."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellmart.jobs import dashboards, incremental, layers
from cellmart.jobs.serving import LATENCY_BY_LOCATION, GoldService
from cellmart.jobs.tables import (
    CHURN_ANALYSIS,
    CUSTOMER_EXPERIENCE,
    MARTS,
    NETWORK_KPIS,
    SIGNAL_QUALITY,
    Mart,
)
from cellmart.plans.dashboards import customer, network, signal
from cellmart.queries.exports import REPORT_DATE, Exports
from cellmart.session import run_concurrently, create_small_dataframe
from cellmart.sources.feeds import SESSION_INCREMENTS
from cellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_gold(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    return Exports(spark, data_dir).aggregated(mart)


def _build_recent_kpis(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return NETWORK_KPIS.aggregate(
        Exports(spark, data_dir).sessions_from(network.get_lookback_start_date(as_of))
    )


def _build_gold_warehouse(
    spark: SparkSession, data_dir: str, *marts: Mart
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda mart: warehouse.table(mart.gold).replace(
            _build_gold(spark, data_dir, mart)
        ),
        marts,
    )
    return warehouse


def dash_net_latency_series(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return hourly mean and tail latency over the last 30 days."""
    return network.latency_series(_build_recent_kpis(spark, data_dir, as_of), as_of)


def dash_net_throughput(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return daily throughput by network type over the last 30 days."""
    return network.throughput(_build_recent_kpis(spark, data_dir, as_of), as_of)


def dash_net_drops(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return drop rate and jitter by location, network type and carrier over the last 30 days."""
    return network.drops(_build_recent_kpis(spark, data_dir, as_of), as_of)


def dash_net_health_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 combinations of location, network type and carrier by network health."""
    return network.healthiest(_build_gold(spark, data_dir, NETWORK_KPIS))


def dash_net_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network performance by hour of day."""
    return network.by_hour_of_day(_build_gold(spark, data_dir, NETWORK_KPIS))


def dash_net_carriers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare carriers by network type over the last 30 days."""
    return network.carriers(_build_recent_kpis(spark, data_dir, as_of), as_of)


def dash_net_vonr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily VoNR (voice over 5G) adoption."""
    return network.vonr_adoption(_build_gold(spark, data_dir, NETWORK_KPIS))


def kpi_network_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return network-wide summary KPIs for the last 30 days."""
    return network.summary(_build_recent_kpis(spark, data_dir, as_of), as_of)


def dash_sig_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly signal strength versus throughput by locality."""
    return signal.scatter(_build_gold(spark, data_dir, SIGNAL_QUALITY))


def dash_sig_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of signal categories by locality and hour."""
    return signal.distribution(_build_gold(spark, data_dir, SIGNAL_QUALITY))


def dash_sig_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily signal strength and the share of acceptable readings by network generation."""
    return signal.over_time(_build_gold(spark, data_dir, SIGNAL_QUALITY))


def dash_sig_throughput_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput and latency, bucketed by each locality's hourly signal strength."""
    return signal.throughput_by_range(_build_gold(spark, data_dir, SIGNAL_QUALITY))


def dash_sig_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest discrepancies between measurement instruments."""
    return signal.instruments(_build_gold(spark, data_dir, SIGNAL_QUALITY))


def kpi_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide signal KPIs."""
    return signal.summary(_build_gold(spark, data_dir, SIGNAL_QUALITY))


def dash_cust_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn, retention and average revenue per user (ARPU) by contract type."""
    return customer.by_contract(_build_gold(spark, data_dir, CUSTOMER_EXPERIENCE))


def dash_cust_revenue_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn, lifetime value and risk by monthly charge band."""
    return customer.by_revenue_band(_build_gold(spark, data_dir, CUSTOMER_EXPERIENCE))


def dash_cust_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer lifetime value by tenure and contract type."""
    return customer.lifetime_value(_build_gold(spark, data_dir, CUSTOMER_EXPERIENCE))


def dash_cust_internet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn, ARPU and add-on adoption by internet service."""
    return customer.by_internet_service(
        _build_gold(spark, data_dir, CUSTOMER_EXPERIENCE)
    )


def dash_cust_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts and monthly revenue by churn risk tier."""
    return customer.by_risk_tier(_build_gold(spark, data_dir, CHURN_ANALYSIS))


def dash_cust_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cohorts by monthly revenue at risk."""
    return customer.revenue_at_risk(_build_gold(spark, data_dir, CHURN_ANALYSIS))


def kpi_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide customer, churn and revenue KPIs."""
    return customer.summary(_build_gold(spark, data_dir, CHURN_ANALYSIS))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the gold tables, publish all 21 datasets from them, and return the dataset row counts."""
    return dashboards.refresh(_build_gold_warehouse(spark, data_dir, *MARTS), as_of)


def latency_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time mean latency by location.

    To serve repeated queries from an in-memory cache, see :class:`cellmart.jobs.serving.GoldService`.
    """
    return network.latency_by_location(_build_gold(spark, data_dir, NETWORK_KPIS))


def latency_by_location_one_day(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DATE,
    network_type: str = "5G",
) -> DataFrame:
    """Return mean latency by location, reading a single partition of the hourly KPI table."""
    return dashboards.get_daily_latency(
        _build_gold_warehouse(spark, data_dir, NETWORK_KPIS), day, network_type
    )


def gold_sql_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SQL results and statistics for the two hot gold tables when uncached, cached, refreshed and released."""
    exports = Exports(spark, data_dir)
    observations = []
    warehouse = exports.warehouse_with_silver(NETWORK_KPIS.lane)
    incremental.refresh_network_kpis(warehouse)
    layers.aggregate(warehouse, CHURN_ANALYSIS, exports.customers)

    def record_phase(phase: str) -> None:
        for spec, measure in (
            (NETWORK_KPIS.gold, "total_sessions"),
            (CHURN_ANALYSIS.gold, "total_customers"),
        ):
            query = f"SELECT count(*), coalesce(sum({measure}), 0) FROM {spec.name}"
            result = service.sql(query).first()
            is_cached = service.is_served_from_memory(query)
            statistics = service.statistics(spec)
            stats_column_count = sum(
                not name.startswith("_") for name in statistics.columns
            )
            observations.append(
                (
                    phase,
                    spec.name,
                    *result,
                    is_cached,
                    statistics.row_count,
                    stats_column_count,
                )
            )
        log.info(
            "latency per location, %s: %.3f s",
            phase,
            service.seconds_for(LATENCY_BY_LOCATION),
        )

    with GoldService(warehouse) as service:
        record_phase("cold")
        service.keep_in_memory()
        record_phase("hot")
        incremental.merge_sessions(warehouse, exports.raw(SESSION_INCREMENTS))
        incremental.refresh_network_kpis(warehouse)
        record_phase("refreshed")
    record_phase("released")
    metrics_schema = "row_count bigint, total bigint, in_memory boolean, stats_row_count bigint, stats_columns int"
    return create_small_dataframe(
        spark, observations, f"phase string, table_name string, {metrics_schema}"
    )
