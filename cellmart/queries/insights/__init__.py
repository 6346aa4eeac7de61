"""Business analytics queries and models computed directly from the exports."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cellmart.plans import models, silver
from cellmart.plans.insights import (
    coverage,
    customers,
    network,
    retention,
    service_levels,
)
from cellmart.queries.exports import REPORT_DATE, Exports

TRAINING_CUTOFF = datetime(2025, 5, 22, tzinfo=UTC)


def _load_customers_for_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return Exports(spark, data_dir, reused=silver.CUSTOMERS).customers


def insight_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare network performance by daypart to identify the worst time of day."""
    return network.by_daypart(Exports(spark, data_dir).sessions)


def insight_5g_vs_4g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 5G and 4G performance, overall and by location."""
    return network.generations_compared(Exports(spark, data_dir).sessions)


def insight_congestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency, jitter and drops by congestion level and network generation."""
    return network.by_congestion(Exports(spark, data_dir).sessions)


def kpi_vonr_5g_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of 5G sessions with VoNR (voice over 5G) by day and carrier."""
    return network.vonr_penetration(Exports(spark, data_dir).sessions)


def latency_benchmark_5g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median and tail 5G latency with industry targets, by location and carrier."""
    return network.latency_benchmark(Exports(spark, data_dir).sessions)


def drop_rate_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade drop rates by location and carrier against industry benchmarks, reporting confidence in poor grades."""
    return network.drop_rate_benchmark(Exports(spark, data_dir).sessions)


def maintenance_windows(
    spark: SparkSession, data_dir: str, hours: int = network.MAINTENANCE_HOURS
) -> DataFrame:
    """Find the maintenance window that affects the fewest sessions at each location."""
    return network.maintenance_windows(Exports(spark, data_dir).sessions, hours)


def jitter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jitter percentiles by network generation and carrier."""
    return network.jitter_curve(Exports(spark, data_dir).sessions)


def network_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and monthly network KPIs by location and network type."""
    return network.daily_and_monthly_kpis(Exports(spark, data_dir).sessions)


def insight_throughput_by_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput and the uplift of 5G over 4G by signal category."""
    return coverage.throughput_by_category(Exports(spark, data_dir).readings)


def signal_coverage_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each locality has over 80% Excellent or Good readings, and report any shortfall."""
    return coverage.coverage_goal(Exports(spark, data_dir).readings)


def insight_signal_vs_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare connection drop rates between locations with poor and good coverage."""
    exports = Exports(spark, data_dir)
    return coverage.signal_against_drops(exports.readings, exports.sessions)


def coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of poor signal as candidates for new small cells."""
    return coverage.holes(Exports(spark, data_dir).readings)


def insight_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn by service, contract, tenure, payment method and price band."""
    return customers.churn_by_factor(Exports(spark, data_dir).customers)


def insight_critical_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohorts with a churn rate above 50% and their revenue at risk."""
    return customers.critical_cohorts(Exports(spark, data_dir).customers)


def kpi_arpu_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per active customer (ARPU), overall and by contract and internet service."""
    return customers.revenue_per_user(Exports(spark, data_dir).customers)


def kpi_monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn between consecutive month-end snapshots with the industry range, by contract type."""
    return retention.compute_monthly_churn(Exports(spark, data_dir).customer_months)


def insight_retention_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn reduction associated with autopay or tech support among comparable customers."""
    return retention.offers_compared(Exports(spark, data_dir).customers)


def retention_targets(
    spark: SparkSession, data_dir: str, percent: float = customers.TARGET_PERCENT
) -> DataFrame:
    """Rank the active customers with the highest churn risk for a retention campaign."""
    return customers.retention_targets(
        _load_customers_for_reuse(spark, data_dir), percent
    )


def clv_projected(
    spark: SparkSession,
    data_dir: str,
    horizon_months: int = customers.HORIZON_MONTHS,
    monthly_discount: float = customers.MONTHLY_DISCOUNT_RATE,
) -> DataFrame:
    """Project each active customer's expected remaining tenure and discounted future revenue."""
    return customers.projected_value(
        _load_customers_for_reuse(spark, data_dir), horizon_months, monthly_discount
    )


def churn_risk_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed odds ratio for each factor in the churn risk score."""
    return models.refit_risk_score(Exports(spark, data_dir).customers)


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an out-of-sample churn probability for every customer."""
    return models.churn_probabilities(_load_customers_for_reuse(spark, data_dir))


def drop_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on sessions before ``cutoff`` and predict the drop probability for those at or after it."""
    return models.drop_probabilities(Exports(spark, data_dir).sessions, cutoff)


def customer_network_experience(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return churn by network quality at each customer's service address."""
    exports = Exports(spark, data_dir)
    return service_levels.churn_by_network_experience(
        exports.customers, exports.sessions, exports.homes, as_of
    )


def fiber_sla_tracking(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    min_sessions: int = service_levels.MIN_SESSIONS_PER_DAY,
) -> DataFrame:
    """Track daily compliance with the 5% drop rate SLA for each active fiber customer, and flag quality alerts."""
    exports = Exports(spark, data_dir)
    return service_levels.fiber_service_levels(
        exports.customers, exports.sessions, exports.homes, as_of, min_sessions
    )
