"""Publish dashboard datasets and serve daily metrics using partition pruning."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.jobs.layers import BATCH_ID_METADATA_KEY
from cellmart.jobs.tables import (
    CHURN_ANALYSIS,
    CUSTOMER_EXPERIENCE,
    MARTS,
    NETWORK_KPIS,
    SIGNAL_QUALITY,
    Mart,
)
from cellmart.plans.dashboards import customer, network, signal
from cellmart.session import kept_in_memory, run_concurrently, create_small_dataframe
from cellmart.sources.table import MissingVersionError, Snapshot, TableSpec
from cellmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DashboardDataset:
    """The dataset behind a chart or KPI counter, and its source gold table."""

    dashboard: str
    name: str
    mart: Mart
    plan: Callable[..., DataFrame]
    recent: bool = False

    @property
    def spec(self) -> TableSpec:
        """The spec of the table that the dashboard reads."""
        return TableSpec(self.name, "dashboards")

    def compute(self, gold_df: DataFrame, as_of: date) -> DataFrame:
        """Compute the dataset. If ``recent`` is set, its lookback window is relative to ``as_of``."""
        return self.plan(gold_df, as_of) if self.recent else self.plan(gold_df)


DATASETS = (
    DashboardDataset(
        "network",
        "dash_net_latency_series",
        NETWORK_KPIS,
        network.latency_series,
        recent=True,
    ),
    DashboardDataset(
        "network", "dash_net_throughput", NETWORK_KPIS, network.throughput, recent=True
    ),
    DashboardDataset(
        "network", "dash_net_drops", NETWORK_KPIS, network.drops, recent=True
    ),
    DashboardDataset(
        "network", "dash_net_health_top20", NETWORK_KPIS, network.healthiest
    ),
    DashboardDataset(
        "network", "dash_net_peak_hour", NETWORK_KPIS, network.by_hour_of_day
    ),
    DashboardDataset(
        "network", "dash_net_carriers", NETWORK_KPIS, network.carriers, recent=True
    ),
    DashboardDataset("network", "dash_net_vonr", NETWORK_KPIS, network.vonr_adoption),
    DashboardDataset(
        "network", "kpi_network_summary", NETWORK_KPIS, network.summary, recent=True
    ),
    DashboardDataset("signal", "dash_sig_scatter", SIGNAL_QUALITY, signal.scatter),
    DashboardDataset(
        "signal", "dash_sig_distribution", SIGNAL_QUALITY, signal.distribution
    ),
    DashboardDataset("signal", "dash_sig_over_time", SIGNAL_QUALITY, signal.over_time),
    DashboardDataset(
        "signal",
        "dash_sig_throughput_by_category",
        SIGNAL_QUALITY,
        signal.throughput_by_range,
    ),
    DashboardDataset(
        "signal", "dash_sig_instruments", SIGNAL_QUALITY, signal.instruments
    ),
    DashboardDataset("signal", "kpi_signal_summary", SIGNAL_QUALITY, signal.summary),
    DashboardDataset(
        "customer", "dash_cust_contract", CUSTOMER_EXPERIENCE, customer.by_contract
    ),
    DashboardDataset(
        "customer",
        "dash_cust_revenue_band",
        CUSTOMER_EXPERIENCE,
        customer.by_revenue_band,
    ),
    DashboardDataset(
        "customer", "dash_cust_clv", CUSTOMER_EXPERIENCE, customer.lifetime_value
    ),
    DashboardDataset(
        "customer",
        "dash_cust_internet",
        CUSTOMER_EXPERIENCE,
        customer.by_internet_service,
    ),
    DashboardDataset(
        "customer", "dash_cust_risk_tier", CHURN_ANALYSIS, customer.by_risk_tier
    ),
    DashboardDataset(
        "customer",
        "dash_cust_revenue_at_risk",
        CHURN_ANALYSIS,
        customer.revenue_at_risk,
    ),
    DashboardDataset(
        "customer", "kpi_customer_summary", CHURN_ANALYSIS, customer.summary
    ),
)


def get_consistent_gold_snapshots(warehouse: Warehouse) -> dict[Mart, Snapshot]:
    """Return the latest gold snapshots that all share the same batch ID.

    If a refresh has replaced only some of the tables, return the snapshots of the previous batch.
    """
    tables = {mart: warehouse.table(mart.gold) for mart in MARTS}
    latest_versions = {mart: table.snapshot().version for mart, table in tables.items()}
    snapshots_by_batch: dict[str | None, dict[Mart, Snapshot]] = {}
    for offset in range(max(latest_versions.values()) + 1):
        for mart in (mart for mart in MARTS if offset <= latest_versions[mart]):
            snapshot = tables[mart].snapshot(latest_versions[mart] - offset)
            batch_snapshots = snapshots_by_batch.setdefault(
                snapshot.notes.get(BATCH_ID_METADATA_KEY), {}
            )
            batch_snapshots.setdefault(mart, snapshot)
            if len(batch_snapshots) == len(MARTS):
                return batch_snapshots
    raise MissingVersionError("no load has built all gold tables")


def publish(
    warehouse: Warehouse, gold_dfs: Mapping[Mart, DataFrame], as_of: date
) -> DataFrame:
    """Compute and overwrite every dataset, reading each gold table once. Return the row count per dataset."""
    with ExitStack() as cache_stack:
        cached_dfs = {
            mart: cache_stack.enter_context(kept_in_memory(df))
            for mart, df in gold_dfs.items()
        }

        def publish_dataset(dataset: DashboardDataset) -> tuple[str, str, int]:
            df = dataset.compute(cached_dfs[dataset.mart], as_of)
            snapshot = warehouse.publish(dataset.spec, df, arranged=True)
            return dataset.dashboard, dataset.name, snapshot.rows_written

        counts = run_concurrently(warehouse.spark, publish_dataset, DATASETS)
    return create_small_dataframe(
        warehouse.spark, counts, "dashboard string, data_set string, row_count bigint"
    )


def refresh(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Publish every dataset from a consistent set of gold snapshots."""
    gold_dfs = {
        mart: snapshot.rows()
        for mart, snapshot in get_consistent_gold_snapshots(warehouse).items()
    }
    return publish(warehouse, gold_dfs, as_of)


def get_daily_latency(
    warehouse: Warehouse, event_date: date, network_type: str
) -> DataFrame:
    """Return mean latency per location for one date and network type, reading only that partition."""
    snapshot = warehouse.table(NETWORK_KPIS.gold).snapshot()
    partition_df = (
        snapshot.restrict("event_date", [event_date])
        .restrict("network_type", [network_type])
        .rows()
    )
    return network.latency_by_location(
        partition_df.filter(F.col("network_type") == network_type)
    )
