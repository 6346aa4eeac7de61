"""Queries that build, write, register and return a single silver or gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmart.jobs import layers, tables
from cellmart.plans import gold
from cellmart.queries.exports import Exports, drop_metadata_columns
from cellmart.sources.warehouse import Warehouse


def _build_silver(
    spark: SparkSession, data_dir: str, lane: tables.FeedPipeline
) -> DataFrame:
    bronze_df = Exports(spark, data_dir).landed(lane)
    return drop_metadata_columns(
        layers.clean(Warehouse.scratch(spark), lane, bronze_df).rows()
    )


def _build_gold(spark: SparkSession, data_dir: str, mart: tables.Mart) -> DataFrame:
    silver_df = Exports(spark, data_dir).cleaned(mart.lane.cleaning)
    return drop_metadata_columns(
        layers.aggregate(Warehouse.scratch(spark), mart, silver_df).rows()
    )


def silver_signal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validated, deduplicated signal readings with their category, score and network generation."""
    return _build_silver(spark, data_dir, tables.SIGNAL)


def silver_network_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validated, deduplicated sessions with their quality index and performance tier."""
    return _build_silver(spark, data_dir, tables.SESSIONS)


def silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed row per customer, with segments, lifetime value and churn risk score."""
    return _build_silver(spark, data_dir, tables.CUSTOMERS)


def gold_network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly network KPIs by location, network type and carrier."""
    return _build_gold(spark, data_dir, tables.NETWORK_KPIS)


def gold_signal_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly signal KPIs by locality and network generation."""
    return _build_gold(spark, data_dir, tables.SIGNAL_QUALITY)


def gold_customer_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build revenue, churn and service adoption metrics by customer segment."""
    return _build_gold(spark, data_dir, tables.CUSTOMER_EXPERIENCE)


def gold_churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build churn cohorts with their risk tier."""
    return _build_gold(spark, data_dir, tables.CHURN_ANALYSIS)


def kpi_gold_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time network and churn KPIs reported at the end of a gold build."""
    exports = Exports(spark, data_dir)
    return gold.compute_headline_kpis(
        exports.aggregated(tables.NETWORK_KPIS),
        exports.aggregated(tables.CHURN_ANALYSIS),
    )
