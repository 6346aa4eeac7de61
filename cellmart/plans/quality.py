"""Data quality checks for each table, and reports built from their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmart.functions import bands, exact, alias_columns, parsing, scores
from cellmart.operators.checks import (
    FAIL,
    STATUSES,
    Check,
    accepted_values,
    in_range,
    no_duplicates,
    not_null,
    count_orphans,
    positive,
    run_checks,
)
from cellmart.operators.joins import union_all
from cellmart.plans import star
from cellmart.session import run_concurrently
from cellmart.sources.feeds import STRING

RUN_TIMESTAMP_COLUMN = "run_timestamp"

# Columns that must be populated in an ingested batch before cleaning starts.
BRONZE_REQUIRED_COLUMNS = {
    "bronze_signal_metrics": (
        "timestamp_raw",
        "locality",
        "signal_strength_dbm",
        "latency_ms",
    ),
    "bronze_5g_network": ("timestamp_raw", "location", "download_mbps", "latency_ms"),
    "bronze_customer_churn": ("customer_id", "monthly_charges", "contract_type"),
}

# Accepted values for categorical columns from the billing system.
VALID_GENDERS = ("male", "female", "unknown")
VALID_CONTRACT_TYPES = ("Month-to-month", "One year", "Two year")
VALID_INTERNET_SERVICES = ("DSL", "Fiber optic", "No")


def _signal_suite() -> list[Check]:
    return [
        *map(
            not_null,
            ("locality", "event_timestamp", "signal_strength_dbm", "latency_ms"),
        ),
        in_range(
            "signal_strength_dbm",
            scores.WEAKEST_SIGNAL_DBM,
            scores.STRONGEST_SIGNAL_DBM,
        ),
        *map(positive, ("latency_ms", "throughput_mbps")),
        accepted_values("signal_category", bands.signal_category.labels),
        # Intentionally coarser than the table key: two signal strengths for one timestamp and locality are suspect.
        no_duplicates("event_timestamp", "locality"),
    ]


def _session_suite() -> list[Check]:
    return [
        *map(not_null, ("location", "event_timestamp", "download_mbps", "latency_ms")),
        in_range("latency_ms", 0, 2000),
        in_range("jitter_ms", 0, 1000),
        *map(positive, ("download_mbps", "upload_mbps", "latency_ms")),
        accepted_values("network_type", bands.NETWORK_TYPES),
        accepted_values("performance_tier", bands.performance_tier.labels),
        no_duplicates("event_timestamp", "location", "device_model"),
    ]


def _customer_suite() -> list[Check]:
    return [
        *map(not_null, ("customer_id", "monthly_charges", "contract_type")),
        in_range("monthly_charges", 0, 500),
        *map(positive, ("monthly_charges", "tenure_months")),
        accepted_values("gender", VALID_GENDERS),
        accepted_values("contract_type", VALID_CONTRACT_TYPES),
        accepted_values("internet_service", VALID_INTERNET_SERVICES),
        no_duplicates("customer_id"),
    ]


SILVER_SUITES = {
    "silver_signal_metrics": _signal_suite,
    "silver_network_performance": _session_suite,
    "silver_customer": _customer_suite,
}


def check_bronze(table_name: str, rows: DataFrame) -> DataFrame:
    """Check a bronze table for missing required values. Empty strings count as missing."""
    required_columns = BRONZE_REQUIRED_COLUMNS[table_name]
    string_columns = {
        name: parsing.non_empty(name)
        for name in required_columns
        if rows.schema[name].dataType == STRING
    }
    return run_checks(
        rows.withColumns(string_columns),
        table_name,
        [not_null(name) for name in required_columns],
    )


def check_silver(table_name: str, rows: DataFrame) -> DataFrame:
    """Run the data quality suite for a silver table."""
    return run_checks(rows, table_name, SILVER_SUITES[table_name]())


def summarize_quality_gate(results: DataFrame) -> DataFrame:
    """Count one run's checks by status, per table and overall ('all'). Only a FAIL status fails the quality gate."""
    is_failed = F.col("status") == FAIL
    failed_names = F.collect_list(F.when(is_failed, F.col("check_name")))
    scoped_results = results.withColumn(
        "table_name", F.explode(F.array("table_name", F.lit("all")))
    )
    return scoped_results.groupBy("table_name").agg(
        *alias_columns(
            checks=F.count("*"),
            **{
                f"{status.lower()}_count": F.count_if(F.col("status") == status)
                for status in STATUSES
            },
            failed_checks=F.array_join(F.sort_array(failed_names), "; "),
            gate_open=~F.bool_or(is_failed),
        )
    )


def compute_check_trend(check_log: DataFrame) -> DataFrame:
    """Compare each logged result with the previous run of the same check."""
    check_window = Window.partitionBy("table_name", "check_name").orderBy(
        RUN_TIMESTAMP_COLUMN
    )

    def diff_from_previous(value: Column) -> Column:
        return value - F.lag(value).over(check_window)

    return check_log.withColumns(
        {
            "run_no": F.row_number().over(check_window),
            "rate_change": exact.quotient(
                diff_from_previous(exact.to_fixed_point("pass_rate"))
            ),
            "worsened": diff_from_previous(
                F.array_position(F.lit(list(STATUSES)), F.col("status"))
            )
            > 0,
        }
    )


def check_foreign_keys(
    *,
    sessions: DataFrame,
    readings: DataFrame,
    customer_months: DataFrame,
    customers: DataFrame,
    cell_sites: DataFrame,
    device_catalog: DataFrame,
) -> DataFrame:
    """Count orphaned rows for each time, cell, device and customer foreign key."""
    spark = sessions.sparkSession
    time_keys = star.dim_time(spark).select("time_key")
    session_dims = {
        "session_time": time_keys,
        "session_cell": cell_sites.select(*star.CELL_NATURAL_KEY),
        "session_device": device_catalog.select("device_model"),
    }
    reading_dims = {
        "signal_time": time_keys,
        "signal_cell": cell_sites.select("location", "network_type"),
    }
    usage_dims = {"usage_customer": customers.select("customer_id")}
    facts_with_dims = [
        (star.select_session_foreign_keys(sessions), session_dims),
        (star.select_reading_foreign_keys(readings), reading_dims),
        (customer_months.filter(star.is_in_calendar("snapshot_date")), usage_dims),
    ]
    return union_all(
        run_concurrently(spark, lambda args: count_orphans(*args), facts_with_dims)
    )
