"""Insight, model and star schema reports computed from warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from cellmart.jobs import star as loads
from cellmart.jobs import tables
from cellmart.plans import models, star
from cellmart.plans.insights import (
    coverage,
    customers,
    network,
    retention,
    service_levels,
)
from cellmart.session import scratch_space
from cellmart.sources.table import Snapshot, TableSpec
from cellmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Report:
    """A report's transformation, its input tables in argument order, and the names of its keyword settings."""

    name: str
    plan: Callable[..., DataFrame]
    inputs: tuple[TableSpec, ...]
    settings: tuple[str, ...] = ()

    @property
    def spec(self) -> TableSpec:
        """The spec of the report's output table."""
        return TableSpec(self.name, "reports")

    def publish(self, warehouse: Warehouse, **settings: Any) -> Snapshot:
        """Compute the report from the latest versions of its inputs and overwrite its output table."""
        with scratch_space(warehouse.spark):
            return warehouse.publish(
                self.spec, self.plan(*map(warehouse.read, self.inputs), **settings)
            )


def _monthly_churn(
    usage: DataFrame, hours: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    dated_usage_df = usage.join(hours, "time_key").withColumnRenamed(
        "date_actual", "snapshot_date"
    )
    return retention.compute_monthly_churn(
        dated_usage_df.join(customer_versions, "customer_key")
    )


_SESSIONS = tables.SESSIONS.silver
_READINGS = tables.SIGNAL.silver
_CUSTOMERS = tables.CUSTOMERS.silver
_HOURS = loads.DIM_TIME.spec
_CELLS = loads.DIM_NETWORK_CELL.spec
_VERSIONS = loads.DIM_CUSTOMER.spec
_SESSION_FACTS = loads.FACT_NETWORK_PERFORMANCE.spec
_SIGNAL_FACTS = loads.FACT_SIGNAL_METRICS.spec
_USAGE_FACTS = loads.FACT_CUSTOMER_USAGE.spec
_SUBSCRIBER_HOME_TABLES = (_CUSTOMERS, _SESSIONS, tables.HOMES)

REPORTS = (
    Report("insight_daypart", network.by_daypart, (_SESSIONS,)),
    Report("insight_5g_vs_4g", network.generations_compared, (_SESSIONS,)),
    Report("insight_congestion_latency", network.by_congestion, (_SESSIONS,)),
    Report("kpi_vonr_5g_only", network.vonr_penetration, (_SESSIONS,)),
    Report("latency_benchmark_5g", network.latency_benchmark, (_SESSIONS,)),
    Report("drop_rate_benchmark", network.drop_rate_benchmark, (_SESSIONS,)),
    Report("maintenance_windows", network.maintenance_windows, (_SESSIONS,)),
    Report("jitter_distribution", network.jitter_curve, (_SESSIONS,)),
    Report("network_kpi_rollup", network.daily_and_monthly_kpis, (_SESSIONS,)),
    Report("drop_risk_model", models.drop_probabilities, (_SESSIONS,), ("cutoff",)),
    Report(
        "insight_throughput_by_signal", coverage.throughput_by_category, (_READINGS,)
    ),
    Report("signal_coverage_goal", coverage.coverage_goal, (_READINGS,)),
    Report("coverage_holes", coverage.holes, (_READINGS,)),
    Report(
        "insight_signal_vs_drops", coverage.signal_against_drops, (_READINGS, _SESSIONS)
    ),
    Report("insight_churn_drivers", customers.churn_by_factor, (_CUSTOMERS,)),
    Report("insight_critical_cohorts", customers.critical_cohorts, (_CUSTOMERS,)),
    Report("kpi_arpu_weighted", customers.revenue_per_user, (_CUSTOMERS,)),
    Report(
        "retention_targets", customers.retention_targets, (_CUSTOMERS,), ("percent",)
    ),
    Report(
        "clv_projected",
        customers.projected_value,
        (_CUSTOMERS,),
        ("horizon_months", "monthly_discount"),
    ),
    Report("insight_retention_offers", retention.offers_compared, (_CUSTOMERS,)),
    Report(
        "customer_network_experience",
        service_levels.churn_by_network_experience,
        _SUBSCRIBER_HOME_TABLES,
        ("as_of",),
    ),
    Report(
        "fiber_sla_tracking",
        service_levels.fiber_service_levels,
        _SUBSCRIBER_HOME_TABLES,
        ("as_of",),
    ),
    Report("churn_risk_refit", models.refit_risk_score, (_CUSTOMERS,)),
    Report("churn_model", models.churn_probabilities, (_CUSTOMERS,)),
    Report("kpi_monthly_churn", _monthly_churn, (_USAGE_FACTS, _HOURS, _VERSIONS)),
    Report("star_churn_by_segment", star.churn_by_segment, (_USAGE_FACTS, _VERSIONS)),
    Report(
        "star_daily_latency",
        star.daily_latency,
        (_SESSION_FACTS, _HOURS, _CELLS),
        ("year",),
    ),
    Report("star_peak_hours", star.peak_hours, (_SESSION_FACTS, _HOURS)),
    Report(
        "star_hourly_volume",
        star.hourly_volume,
        (_SESSION_FACTS, _SIGNAL_FACTS, _HOURS),
    ),
)
