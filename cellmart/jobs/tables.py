"""Bronze, silver and gold table definitions: storage layout and lineage."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cellmart.plans import gold, silver
from cellmart.sources.table import TableSpec


@dataclass(frozen=True, eq=False)
class FeedPipeline:
    """A feed's bronze and silver tables, and the cleaning step between them."""

    cleaning: silver.Cleaning
    bronze: TableSpec
    silver: TableSpec


@dataclass(frozen=True, eq=False)
class Mart:
    """A gold table and the feed pipeline whose silver table it aggregates."""

    lane: FeedPipeline
    aggregate: Callable[[DataFrame], DataFrame]
    gold: TableSpec


SIGNAL = FeedPipeline(
    silver.SIGNAL,
    TableSpec("bronze_signal_metrics", "bronze", partition_by=("network_type",)),
    TableSpec(
        "silver_signal_metrics",
        "silver",
        partition_by=("event_date", "network_type_clean"),
        takes_appends=True,
    ),
)
SESSIONS = FeedPipeline(
    silver.SESSIONS,
    TableSpec("bronze_5g_network", "bronze", partition_by=("network_type",)),
    TableSpec(
        "silver_network_performance",
        "silver",
        partition_by=("event_date", "network_type"),
        cluster_by=("location", "network_type", "carrier"),
        takes_appends=True,
    ),
)
CUSTOMERS = FeedPipeline(
    silver.CUSTOMERS,
    TableSpec("bronze_customer_churn", "bronze"),
    TableSpec("silver_customer", "silver"),
)
FEED_PIPELINES = (SIGNAL, SESSIONS, CUSTOMERS)

# Service addresses are used as ingested and are excluded from the full refresh.
HOMES = TableSpec("bronze_subscriber_homes", "bronze")

NETWORK_KPIS = Mart(
    SESSIONS,
    gold.network_kpis,
    TableSpec(
        "gold_network_kpis",
        "gold",
        partition_by=("event_date", "network_type"),
        cluster_by=("location", "carrier"),
    ),
)
SIGNAL_QUALITY = Mart(
    SIGNAL,
    gold.signal_quality,
    TableSpec(
        "gold_signal_quality",
        "gold",
        partition_by=("event_date", "network_type_clean"),
        cluster_by=("locality", "network_type_clean"),
    ),
)
CUSTOMER_EXPERIENCE = Mart(
    CUSTOMERS,
    gold.customer_experience,
    TableSpec("gold_customer_experience", "gold", partition_by=("contract_type",)),
)
CHURN_ANALYSIS = Mart(
    CUSTOMERS,
    gold.churn_analysis,
    TableSpec(
        "gold_churn_analysis", "gold", cluster_by=("contract_type", "internet_service")
    ),
)
MARTS = (NETWORK_KPIS, SIGNAL_QUALITY, CUSTOMER_EXPERIENCE, CHURN_ANALYSIS)

SERVING_TABLES = (
    *(pipeline.silver for pipeline in FEED_PIPELINES),
    *(mart.gold for mart in MARTS),
)
ALL_TABLES = (*(pipeline.bronze for pipeline in FEED_PIPELINES), *SERVING_TABLES)
