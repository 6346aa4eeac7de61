"""Data quality checks for the raw exports and the silver data derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.functions import alias_columns, parsing
from cellmart.jobs import layers, tables
from cellmart.jobs import quality as gates
from cellmart.operators import profile
from cellmart.operators.joins import union_all
from cellmart.operators.merge import replace_by_key
from cellmart.plans import audit, quality, silver
from cellmart.queries.exports import Exports
from cellmart.session import run_concurrently
from cellmart.sources import feeds
from cellmart.sources.warehouse import Warehouse

# Stages included in the daily funnel report. A silver build logs every stage.
REPORTED_STAGES = {
    tables.SIGNAL: None,
    tables.SESSIONS: ("nulls",),
    tables.CUSTOMERS: ("nulls",),
}

# The (key, measure) columns that help identify a rejected row in each pipeline.
_IDENTIFYING_COLUMNS = {
    tables.SIGNAL: ("locality", "signal_strength_dbm"),
    tables.SESSIONS: ("location", "download_mbps"),
    tables.CUSTOMERS: ("customer_id", "monthly_charges"),
}


def _log_results(spark: SparkSession, results: DataFrame) -> DataFrame:
    return gates.log_results(Warehouse.scratch(spark), results).drop(
        "details", quality.RUN_TIMESTAMP_COLUMN
    )


def _run_suite(
    spark: SparkSession, data_dir: str, lane: tables.FeedPipeline
) -> DataFrame:
    return _log_results(
        spark,
        quality.check_silver(
            lane.silver.name, Exports(spark, data_dir).cleaned(lane.cleaning)
        ),
    )


def dq_suite_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log the nine data quality checks for silver signal readings."""
    return _run_suite(spark, data_dir, tables.SIGNAL)


def dq_suite_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log the twelve data quality checks for silver sessions."""
    return _run_suite(spark, data_dir, tables.SESSIONS)


def dq_suite_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log the ten data quality checks for silver customers."""
    return _run_suite(spark, data_dir, tables.CUSTOMERS)


def dq_bronze_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw feeds for missing required values, log the results, and report whether cleaning can proceed."""
    exports = Exports(spark, data_dir)
    results = _log_results(
        spark, gates.check_layer("bronze", lambda lane: exports.raw(lane.cleaning.feed))
    )
    return results.withColumn("gate_open", F.lit(not gates.failed_checks(results)))


def dq_silver_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log all silver checks, and report per table and overall whether the gold build can proceed."""
    exports = Exports(spark, data_dir)
    results = gates.check_layer("silver", lambda lane: exports.cleaned(lane.cleaning))
    return quality.summarize_quality_gate(_log_results(spark, results))


def dq_log_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the session checks before and after the incremental batch, and report regressions from the log."""
    exports = Exports(spark, data_dir, reused=silver.SESSIONS)
    warehouse = Warehouse.scratch(spark)
    incremental_sessions = silver.SESSIONS.clean(exports.raw(feeds.SESSION_INCREMENTS))
    for sessions in (
        exports.sessions,
        replace_by_key(exports.sessions, incremental_sessions, silver.SESSIONS.key),
    ):
        gates.log_results(
            warehouse, quality.check_silver(tables.SESSIONS.silver.name, sessions)
        )
    return quality.compute_check_trend(warehouse.read(gates.QUALITY_LOG)).select(
        "run_no",
        "check_name",
        "passed",
        "failed",
        "total",
        "pass_rate",
        "status",
        "rate_change",
        "worsened",
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with orphaned time, cell, device or customer foreign keys."""
    exports = Exports(spark, data_dir)
    return quality.check_foreign_keys(
        sessions=exports.sessions,
        readings=exports.readings,
        customer_months=exports.customer_months,
        customers=exports.customers,
        cell_sites=exports.cell_sites,
        device_catalog=exports.device_catalog,
    )


def silver_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each reported cleaning stage."""
    exports = Exports(spark, data_dir)
    return union_all(
        audit.compute_stage_funnel(
            exports.raw(lane.cleaning.feed), lane.cleaning, stages
        )
        for lane, stages in REPORTED_STAGES.items()
    )


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all raw rows excluded from silver and return them with their rejection reason."""
    exports = Exports(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def quarantine(lane: tables.FeedPipeline) -> DataFrame:
        feed, (key_column, value_column) = (
            lane.cleaning.feed,
            _IDENTIFYING_COLUMNS[lane],
        )
        timestamp_column = (
            "timestamp_raw"
            if "timestamp_raw" in feed.columns
            else F.lit(None).cast("string")
        )
        output_columns = alias_columns(
            feed=F.lit(feed.name),
            reason="reason",
            raw_key=parsing.non_empty(key_column),
            timestamp_raw=parsing.non_empty(timestamp_column),
            raw_value=parsing.finite(value_column),
        )
        return (
            layers.quarantine_rejected_rows(warehouse, lane, exports.raw(feed))
            .rows()
            .select(*output_columns)
        )

    return union_all(run_concurrently(spark, quarantine, tables.FEED_PIPELINES))


def null_nan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in every column of the three raw feeds."""
    exports = Exports(spark, data_dir)
    return union_all(
        profile.count_missing_values(exports.raw(feed)).select(
            F.lit(feed.name).alias("table_name"), "*"
        )
        for feed in (lane.cleaning.feed for lane in tables.FEED_PIPELINES)
    )
