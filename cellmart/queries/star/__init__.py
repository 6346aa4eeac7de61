"""Queries that load the star schema tables or build reports from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.jobs import star as loads
from cellmart.jobs.star import StarTable
from cellmart.plans import silver, star
from cellmart.queries.exports import Exports, drop_metadata_columns
from cellmart.session import scratch_space
from cellmart.sources.feeds import SESSION_INCREMENTS
from cellmart.sources.warehouse import Warehouse

REPORT_YEAR = 2025


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: StarTable
) -> DataFrame:
    return loads.load_dimension(
        Warehouse.scratch(spark), dimension, Exports(spark, data_dir)
    ).rows()


def _load_fact_with_lookups(
    exports: Exports, fact: StarTable, *leading_columns: str
) -> DataFrame:
    """Load a fact table and return it with ``leading_columns`` first, joining its dimensions for any it lacks."""
    warehouse = Warehouse.scratch(exports.spark)
    (snapshot,) = loads.load(warehouse, exports, [fact])
    fact_df = enriched_df = drop_metadata_columns(snapshot.rows())
    for dimension in fact.refers_to:
        if lookup_columns := [
            name
            for name in leading_columns
            if name in dimension.schema.names and name not in fact_df.columns
        ]:
            enriched_df = enriched_df.join(
                warehouse.read(dimension.spec).select(dimension.key, *lookup_columns),
                dimension.key,
            )
    return enriched_df.select(*dict.fromkeys([*leading_columns, *fact_df.columns]))


def dim_network_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed combination of location, network type, carrier and band, enriched from the cell inventory."""
    return _load_dimension(spark, data_dir, loads.DIM_NETWORK_CELL)


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed device model, enriched from the device catalog."""
    return _load_dimension(spark, data_dir, loads.DIM_DEVICE)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension, with one row per customer and period of unchanged attributes."""
    return _load_dimension(spark, data_dir, loads.DIM_CUSTOMER)


def fact_network_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session facts joined to their cell and device attributes."""
    keys = ("perf_id", "time_key", "cell_key", "device_key")
    leading_columns = (
        "event_timestamp",
        "location",
        "device_model",
        *keys,
        "cell_id",
        "manufacturer",
    )
    return _load_fact_with_lookups(
        Exports(spark, data_dir, reused=silver.SESSIONS),
        loads.FACT_NETWORK_PERFORMANCE,
        *leading_columns,
    )


def fact_signal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal facts joined to their location attributes."""
    leading_columns = (
        "event_timestamp",
        "location",
        "signal_id",
        "time_key",
        "cell_key",
        "city",
        "network_type",
    )
    enriched_df = _load_fact_with_lookups(
        Exports(spark, data_dir, reused=silver.SIGNAL),
        loads.FACT_SIGNAL_METRICS,
        *leading_columns,
    )
    return enriched_df.withColumnRenamed("location", "locality")


def fact_customer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly usage facts joined to the customer version they reference."""
    leading_columns = (
        "customer_id",
        "time_key",
        "usage_id",
        "customer_key",
        "scd_start_date",
    )
    return _load_fact_with_lookups(
        Exports(spark, data_dir, reused=silver.CUSTOMER_MONTHS),
        loads.FACT_CUSTOMER_USAGE,
        *leading_columns,
    )


def star_daily_latency(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return daily latency and download speed by network type and carrier for one year."""
    return star.daily_latency_from_sessions(
        Exports(spark, data_dir).sessions_from(date(year, 1, 1)), year
    )


def star_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network performance by day of week and hour, flagged as peak or off-peak."""
    return star.peak_hours(
        star.build_session_facts(Exports(spark, data_dir).sessions),
        star.dim_time(spark),
    )


def star_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn by internet service, contract and tenure for current customer versions."""
    customer_months_df = Exports(
        spark, data_dir, reused=silver.CUSTOMER_MONTHS
    ).customer_months
    dim_customer_df = star.build_dim_customer(customer_months_df)
    return star.churn_by_segment(
        star.build_usage_facts(customer_months_df, dim_customer_df), dim_customer_df
    )


def star_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session and signal fact counts for each time dimension hour on days with data and adjacent days."""
    exports = Exports(spark, data_dir)
    fact_dfs = star.build_session_facts(exports.sessions), star.build_signal_facts(
        exports.readings
    )
    return star.hourly_volume(*fact_dfs, star.dim_time(spark))


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate all seven tables, and return each table's row count, linked row count and descriptions."""
    warehouse = Warehouse.scratch(spark)
    with scratch_space(spark):
        exports = Exports(spark, data_dir)
        exports.keep(silver.SESSIONS, silver.SIGNAL, silver.CUSTOMER_MONTHS)
        return loads.refresh(warehouse, exports)


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session facts after an incremental load, flagging rows whose cell or device that load added."""
    warehouse = Warehouse.scratch(spark)
    fact = loads.FACT_NETWORK_PERFORMANCE
    with scratch_space(spark):
        exports = Exports(spark, data_dir, reused=silver.SESSIONS)
        loads.load(warehouse, exports, [fact])
        increment_df = exports.raw(SESSION_INCREMENTS)
        fact_df = loads.upsert_session_facts(
            warehouse, increment_df, exports.cell_sites, exports.device_catalog
        ).rows()

    for dimension, flag in (
        (loads.DIM_NETWORK_CELL, "new_cell"),
        (loads.DIM_DEVICE, "new_device"),
    ):
        table = warehouse.table(dimension.spec)
        initial_keys_df = table.read(0).select(dimension.key, F.lit(False).alias(flag))
        fact_df = fact_df.join(
            table.read()
            .join(initial_keys_df, dimension.key, "left")
            .fillna({flag: True}),
            dimension.key,
        )
    attributes = (
        "network_type",
        "carrier",
        "band",
        "cell_id",
        "manufacturer",
        "new_cell",
        "new_device",
    )
    measures = ("download_mbps", "latency_ms", "dropped_connection")
    return fact_df.select(
        *silver.SESSIONS.key,
        "perf_id",
        "time_key",
        "cell_key",
        "device_key",
        *attributes,
        *measures,
    )
