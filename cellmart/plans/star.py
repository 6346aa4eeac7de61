"""The star schema: four dimension tables, three fact tables, and the reports that join them.

Cell and device surrogate keys are 64-bit hashes of the natural key. Each fact row derives its own keys,
so the two large fact tables load without joins and keys are stable across loads. Collision risk is
negligible for dimensions of up to a few million rows, and the load checks for collisions. The customer
dimension can be far larger, so it uses sequential keys instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, as_column, bands, exact, alias_columns, utc
from cellmart.operators import versions
from cellmart.operators.dedup import least_per_key
from cellmart.operators.joins import join_null_safe, union_all
from cellmart.operators.ranking import with_row_number

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 12, 31)
FIRST_PEAK_HOUR, LAST_PEAK_HOUR = 8, 22
DEFAULT_COUNTRY = "USA"

CELL_NATURAL_KEY = ("location", "network_type", "carrier", "band")

# A change in any of these columns creates a new SCD Type 2 version of the customer.
TRACKED_ATTRIBUTES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "internet_service",
    "streaming_tv",
    "streaming_movies",
    "tech_support",
    "online_security",
    "phone_service",
    "multiple_lines",
)


def is_in_calendar(day: ColumnOrName) -> Column:
    """Check whether a date falls within the range of the time dimension."""
    return as_column(day).between(FIRST_DAY, LAST_DAY)


def _hash_key(*cols: ColumnOrName) -> Column:
    # xxhash64 skips nulls; without the null flags, ('a', null) and (null, 'a') would collide.
    return F.xxhash64(*cols, *map(F.isnull, cols))


def _session_cell_key() -> list[Column]:
    return [
        F.col("location"),
        bands.generation("network_type"),
        F.col("carrier"),
        F.col("band"),
    ]


def _reading_area_key() -> list[Column]:
    null_string = F.lit(None).cast("string")
    return [F.col("locality"), F.col("network_type_clean"), null_string, null_string]


def select_session_foreign_keys(sessions: DataFrame) -> DataFrame:
    """Select each session's time key and the natural keys of its cell and device."""
    foreign_keys = sessions.select(
        utc.time_key("event_timestamp"), *_session_cell_key(), "device_model"
    )
    return foreign_keys.toDF("time_key", *CELL_NATURAL_KEY, "device_model")


def select_reading_foreign_keys(readings: DataFrame) -> DataFrame:
    """Select each reading's time key and area key (a cell natural key with null carrier and band)."""
    return readings.select(utc.time_key("event_timestamp"), *_reading_area_key()).toDF(
        "time_key", *CELL_NATURAL_KEY
    )


def dim_time(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the time dimension with one row per UTC hour. ``day_of_week`` starts at 1 for Sunday."""
    hours = spark.range(
        0, ((end_date - start_date).days + 1) * 24, numPartitions=1
    ).select(
        F.date_add(F.lit(start_date), F.floor(F.col("id") / 24).cast("int")).alias(
            "day"
        ),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return hours.select(
        *alias_columns(
            time_key=utc.hour_key("day", F.col("hour")),
            date_actual="day",
            year=F.year("day"),
            quarter=F.quarter("day"),
            month=F.month("day"),
            month_name=F.date_format("day", "MMMM"),
            week_of_year=F.weekofyear("day"),
            day_of_month=F.dayofmonth("day"),
            day_of_week=F.dayofweek("day"),
            day_name=F.date_format("day", "EEEE"),
            hour="hour",
            is_weekend=F.weekday("day") >= 5,
            is_peak_hour=F.col("hour").between(FIRST_PEAK_HOUR, LAST_PEAK_HOUR),
            fiscal_quarter=F.format_string("Q%d-%d", F.quarter("day"), F.year("day")),
        )
    )


def build_dim_network_cell(
    sessions: DataFrame, readings: DataFrame, cell_sites: DataFrame
) -> DataFrame:
    """Build the cell dimension from all cells and areas referenced by sessions or readings."""
    return build_referenced_cells(
        select_session_foreign_keys(sessions)
        .select(*CELL_NATURAL_KEY)
        .union(select_reading_foreign_keys(readings).select(*CELL_NATURAL_KEY)),
        cell_sites,
    )


def build_referenced_cells(foreign_keys: DataFrame, cell_sites: DataFrame) -> DataFrame:
    """Build one row per referenced cell, enriched from the matching inventory record with the lowest cell ID."""
    distinct_cells = foreign_keys.select(*CELL_NATURAL_KEY).distinct()
    site_lookup = least_per_key(
        cell_sites.select(*CELL_NATURAL_KEY, "cell_id", "latitude", "longitude"),
        CELL_NATURAL_KEY,
    )
    location_lookup = least_per_key(
        cell_sites.select("location", "cell_id", "city", "region", "country"),
        ["location"],
    )
    enriched_cells = join_null_safe(
        distinct_cells, site_lookup, CELL_NATURAL_KEY, "left"
    ).join(location_lookup.drop("cell_id"), "location", "left")
    return enriched_cells.select(
        _hash_key(*CELL_NATURAL_KEY).alias("cell_key"),
        "location",
        "city",
        "region",
        F.coalesce("country", F.lit(DEFAULT_COUNTRY)).alias("country"),
        "latitude",
        "longitude",
        "network_type",
        "carrier",
        "band",
        "cell_id",
    )


def build_dim_device(sessions: DataFrame, device_catalog: DataFrame) -> DataFrame:
    """Build the device dimension from the models seen in sessions, enriched with catalog attributes."""
    distinct_devices = sessions.select("device_model").dropna().distinct()
    enriched_devices = distinct_devices.join(device_catalog, "device_model", "left")
    return enriched_devices.select(
        _hash_key("device_model").alias("device_key"), *device_catalog.columns
    )


def build_dim_customer(customer_months: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per version of the tracked attributes.

    Surrogate keys are ordered by start date first, so loading a later month does not change existing keys.
    """
    customer_versions = versions.build_scd2_versions(
        customer_months, "customer_id", "snapshot_date", TRACKED_ATTRIBUTES
    )
    keyed_versions = with_row_number(
        customer_versions, [versions.START, "customer_id"], "customer_key"
    )
    return keyed_versions.select("customer_key", *customer_versions.columns)


def build_session_facts(sessions: DataFrame) -> DataFrame:
    """Add dimension keys to sessions, dropping rows with no device or outside the calendar range."""
    valid_sessions = sessions.filter(
        F.col("device_model").isNotNull() & is_in_calendar(utc.date("event_timestamp"))
    )
    dimension_keys = {
        "time_key": utc.time_key("event_timestamp"),
        "cell_key": _hash_key(*_session_cell_key()),
        "device_key": _hash_key("device_model"),
    }
    return valid_sessions.withColumns(dimension_keys).withColumnRenamed(
        "vonr_enabled_bool", "vonr_enabled"
    )


def build_signal_facts(readings: DataFrame) -> DataFrame:
    """Add dimension keys to readings, dropping rows outside the calendar range."""
    dimension_keys = {
        "time_key": utc.time_key("event_timestamp"),
        "cell_key": _hash_key(*_reading_area_key()),
    }
    return readings.filter(is_in_calendar(utc.date("event_timestamp"))).withColumns(
        dimension_keys
    )


def build_usage_facts(
    customer_months: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Add time and point-in-time customer keys to monthly snapshots, dropping rows outside the calendar range."""
    snapshots = customer_months.filter(is_in_calendar("snapshot_date"))
    version_lookup = customer_versions.select(
        "customer_id", versions.START, versions.END, "customer_key"
    )
    keyed_snapshots = versions.join_scd2_as_of(
        snapshots, version_lookup, "customer_id", "snapshot_date"
    )
    return keyed_snapshots.withColumn("time_key", utc.hour_key("snapshot_date", 0))


def _preaggregate_sessions(
    facts: DataFrame, *group_keys: ColumnOrName, **extra_counts: Column
) -> DataFrame:
    """Pre-aggregate additive measures by key to reduce the number of rows joined to dimensions."""
    partial_sums = exact.partial_sums("latency_ms", "download_mbps")
    return facts.groupBy(*group_keys).agg(
        *alias_columns(sessions=F.count("*"), **extra_counts), *partial_sums
    )


def _session_avg_metrics() -> list[Column]:
    return alias_columns(
        avg_latency_ms=exact.ExactSum.of_stored("latency_ms").mean(F.sum("sessions")),
        avg_download_mbps=exact.ExactSum.of_stored("download_mbps").mean(
            F.sum("sessions")
        ),
    )


def _is_in_year(year: int) -> Column:
    # time_key starts with the year, so this range filter enables partition pruning on stored fact tables.
    return F.col("time_key").between(year * 10**6, (year + 1) * 10**6 - 1)


def _aggregate_by_day_and_service(partial_aggregates: DataFrame) -> DataFrame:
    group_keys = ("date_actual", "network_type", "carrier")
    return (
        partial_aggregates.groupBy(*group_keys)
        .agg(*_session_avg_metrics(), F.sum("sessions").alias("session_count"))
        .orderBy(*group_keys)
    )


def daily_latency(
    facts: DataFrame, hours: DataFrame, cells: DataFrame, year: int
) -> DataFrame:
    """Compute daily average latency and download speed by network generation and carrier for one year."""
    partial_aggregates = _preaggregate_sessions(
        facts.filter(_is_in_year(year)), "time_key", "cell_key"
    )
    return _aggregate_by_day_and_service(
        partial_aggregates.join(hours.filter(F.col("year") == year), "time_key").join(
            cells, "cell_key"
        )
    )


def daily_latency_from_sessions(sessions: DataFrame, year: int) -> DataFrame:
    """Compute :func:`daily_latency` without dimension joins, since silver sessions already have the attributes."""
    group_keys = alias_columns(
        date_actual=utc.date("event_timestamp"),
        network_type=bands.generation("network_type"),
    )
    return _aggregate_by_day_and_service(
        _preaggregate_sessions(
            build_session_facts(sessions).filter(_is_in_year(year)),
            *group_keys,
            "carrier",
        )
    )


def peak_hours(facts: DataFrame, hours: DataFrame) -> DataFrame:
    """Aggregate performance by day of week and hour. The drop rate excludes sessions with a null drop flag."""
    is_dropped = F.col("dropped_connection")
    return (
        _preaggregate_sessions(
            facts,
            "time_key",
            dropped=F.count_if(is_dropped),
            flagged=F.count(is_dropped),
        )
        .join(hours, "time_key")
        .groupBy("hour", "day_name", "is_peak_hour")
        .agg(
            *_session_avg_metrics(),
            exact.percent(F.sum("dropped"), F.sum("flagged")).alias("drop_rate_pct"),
        )
        .orderBy("hour", "day_name")
    )


def churn_by_segment(facts: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Aggregate churn by service, contract and tenure, using only facts linked to current customer versions."""
    current_versions = customer_versions.filter(versions.IS_CURRENT).select(
        "customer_key", "internet_service"
    )
    group_keys = ("internet_service", "contract_type", "tenure_segment")
    measures = alias_columns(
        customers=F.count("*"),
        churned=F.count_if("churn"),
        avg_monthly_charges=exact.mean("monthly_charges"),
        churn_rate_pct=exact.percent_where("churn"),
    )
    return (
        facts.select(
            "customer_key",
            "contract_type",
            "tenure_segment",
            "churn",
            "monthly_charges",
        )
        .join(current_versions, "customer_key")
        .groupBy(*group_keys)
        .agg(*measures)
        .orderBy(F.desc("churn_rate_pct"), *group_keys)
    )


def hourly_volume(
    session_rows: DataFrame, signal_rows: DataFrame, hours: DataFrame
) -> DataFrame:
    """Count sessions and readings for every hour of each day with data and its adjacent days.

    Missing hours are zero-filled to expose gaps in a feed, including gaps of whole days.
    """
    feed_counts = union_all(
        facts.groupBy("time_key").agg(F.count("*").alias(name))
        for facts, name in ((session_rows, "sessions"), (signal_rows, "readings"))
    )
    totals = feed_counts.groupBy("time_key").agg(
        *alias_columns(sessions=F.sum("sessions"), readings=F.sum("readings"))
    )
    hourly_counts = hours.join(totals, "time_key", "left").fillna(
        0, ["sessions", "readings"]
    )
    # The unpartitioned window runs in a single task, which is fine because the time dimension has a fixed size.
    three_day_window = Window.orderBy(F.unix_date("date_actual")).rangeBetween(-1, 1)
    rolling_count = F.sum(F.col("sessions") + F.col("readings")).over(three_day_window)
    return (
        hourly_counts.withColumn("_facts", rolling_count)
        .filter(F.col("_facts") > 0)
        .drop("_facts")
        .orderBy("time_key")
    )
