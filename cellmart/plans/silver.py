"""Silver layer: typed, validated and deduplicated rows.

Each feed's cleaning rules are declared once, as a :class:`Cleaning`. The silver table, the stage funnel and
the quarantine are all derived from that declaration, which keeps them consistent.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import bands, with_pushdown_barrier, parsing, scores, utc
from cellmart.operators.dedup import least_per_key
from cellmart.plans.bronze import BATCH_ID_COLUMN, INGESTION_TIMESTAMP_COLUMN
from cellmart.sources import feeds
from cellmart.sources.feeds import Feed

SILVER_TIMESTAMP_COLUMN = "_silver_timestamp"


@dataclass(frozen=True)
class ValidationRule:
    """A named validation stage with a SQL condition that one column must satisfy."""

    stage: str
    column: str
    condition: str

    def __str__(self) -> str:
        return f"{self.column} {self.condition}"


@dataclass(frozen=True, eq=False)
class Cleaning:
    """Specification for transforming a feed into a silver table.

    ``parse_key`` returns the key columns that need parsing or normalizing. A row must be non-null in the
    ``filled`` columns and then pass the rules in ``limits``, in order. ``project`` returns the silver
    output columns, and ``carried`` lists additional passthrough columns.
    """

    name: str
    feed: Feed
    key: tuple[str, ...]
    parse_key: Callable[[], dict[str, Column]]
    filled: tuple[str, ...]
    limits: tuple[ValidationRule, ...]
    project: Callable[[], list[Column | str]]
    carried: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null for a row to pass validation."""
        return list(
            dict.fromkeys([*self.filled, *(rule.column for rule in self.limits)])
        )

    @property
    def stages(self) -> dict[str, str]:
        """The SQL predicates that a parsed row must satisfy, keyed by stage in validation order."""
        return {
            "nulls": _not_null_predicate(self.filled),
            **{rule.stage: str(rule) for rule in self.limits},
        }

    @property
    def is_valid(self) -> Column:
        """True for a parsed row that passes every stage; otherwise false or null."""
        return F.expr(" AND ".join(self.stages.values()))

    def parse(self, raw: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
        """Select the feed's columns, replace empty strings and non-finite numbers with null, and parse the key."""
        return raw.select(*self._tidy_columns, *keep).withColumns(self.parse_key())

    def clean(self, raw: DataFrame) -> DataFrame:
        """Validate and deduplicate raw or bronze rows into silver rows, keeping the minimum valid row per key.

        The bronze ingestion timestamp and batch ID are preserved if present. Derived columns are computed
        after the single shuffle, so only source data is shuffled.
        """
        lineage_columns = [
            name
            for name in (INGESTION_TIMESTAMP_COLUMN, BATCH_ID_COLUMN)
            if name in raw.columns
        ]
        # Prefilter raw columns for predicate pushdown. This is safe: if a parsed value passes, so does its raw value.
        required_raw_columns = [
            name for name in self.filled if name in self.feed.columns
        ]
        prefiltered = raw.filter(
            " AND ".join(
                [_not_null_predicate(required_raw_columns), *map(str, self.limits)]
            )
        )
        deduplicated = least_per_key(
            self.parse(prefiltered, lineage_columns).filter(self.is_valid), self.key
        )
        return deduplicated.select(
            *self._silver_columns, *self.carried, *lineage_columns
        )

    def preview(self, raw: DataFrame) -> DataFrame:
        """Return silver rows without deduplicating, which avoids a shuffle and allows column pruning."""
        return self.parse(raw).filter(self.is_valid).select(*self._silver_columns)

    # Building a Column takes several JVM calls, so cache the long column lists.
    @cached_property
    def _tidy_columns(self) -> list[Column]:
        normalizers = {feeds.STRING: parsing.non_empty, feeds.DOUBLE: parsing.finite}
        return [
            normalizers.get(field.dataType, F.col)(field.name).alias(field.name)
            for field in self.feed.schema
        ]

    @cached_property
    def _silver_columns(self) -> list[Column | str]:
        return self.project()


def _not_null_predicate(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def _parse_event_time() -> dict[str, Column]:
    return {
        "event_timestamp": with_pushdown_barrier(
            parsing.parse_utc_timestamp("timestamp_raw")
        ),
        # Strings for the same timestamp differ only in trailing zeros, so sorting by length matches string order.
        "timestamp_raw": F.octet_length("timestamp_raw"),
    }


def _signal_columns() -> list[Column | str]:
    event_date = utc.date("event_timestamp")
    return [
        "event_timestamp",
        event_date.cast("string").alias("event_date"),
        utc.hour("event_timestamp").alias("event_hour"),
        F.month(event_date).alias("event_month"),
        F.year(event_date).alias("event_year"),
        "locality",
        "latitude",
        "longitude",
        "signal_strength_dbm",
        "signal_quality_pct",
        "throughput_mbps",
        "latency_ms",
        "network_type",
        bands.generation("network_type").alias("network_type_clean"),
        bands.signal_category("signal_strength_dbm").alias("signal_category"),
        scores.signal_score("signal_strength_dbm").alias("signal_score"),
        "bb60c_dbm",
        "srsran_dbm",
        "bladerfxa9_dbm",
    ]


def _session_columns() -> list[Column | str]:
    return [
        "event_timestamp",
        utc.date_text("event_timestamp").alias("event_date"),
        utc.hour("event_timestamp").alias("event_hour"),
        "location",
        "network_type",
        "carrier",
        "band",
        "signal_strength_dbm",
        "download_mbps",
        "upload_mbps",
        "latency_ms",
        "jitter_ms",
        "ping_ms",
        parsing.flag("dropped_connection").alias("dropped_connection"),
        parsing.flag("vonr_enabled").alias("vonr_enabled_bool"),
        "congestion_level",
        "handover_count",
        "battery_pct",
        "temperature_c",
        "connected_duration_min",
        "data_usage_mb",
        "video_quality_score",
        (F.col("download_mbps") + F.col("upload_mbps")).alias("total_throughput_mbps"),
        scores.network_quality_index("latency_ms", "download_mbps", "jitter_ms").alias(
            "network_quality_index"
        ),
        bands.performance_tier("download_mbps").alias("performance_tier"),
        "device_model",
    ]


def _customer_columns() -> list[Column | str]:
    def parse_yes_no(name: str) -> Column:
        return parsing.is_yes(name).alias(name)

    internet = F.trim("internet_service")
    contract = F.trim("contract_type")
    return [
        F.col("trimmed_id").alias("customer_id"),
        F.lower(F.trim("gender")).alias("gender"),
        (F.col("senior_citizen") != 0).alias("senior_citizen"),
        parse_yes_no("partner"),
        parse_yes_no("dependents"),
        "tenure_months",
        bands.tenure_segment("tenure_months").alias("tenure_segment"),
        parse_yes_no("phone_service"),
        internet.alias("internet_service"),
        parse_yes_no("online_security"),
        parse_yes_no("tech_support"),
        parse_yes_no("streaming_tv"),
        parse_yes_no("streaming_movies"),
        contract.alias("contract_type"),
        parse_yes_no("paperless_billing"),
        F.trim("payment_method").alias("payment_method"),
        "monthly_charges",
        parsing.amount("total_charges").alias("total_charges"),
        bands.revenue_segment("monthly_charges").alias("revenue_segment"),
        parse_yes_no("churn"),
        scores.lifetime_value("monthly_charges", "tenure_months").alias("clv"),
        scores.churn_risk_score(
            contract, "tenure_months", "monthly_charges", internet
        ).alias("churn_risk_score"),
    ]


SIGNAL = Cleaning(
    name="signal_metrics",
    feed=feeds.SIGNAL_READINGS,
    key=("event_timestamp", "locality", "signal_strength_dbm"),
    parse_key=_parse_event_time,
    filled=("event_timestamp", "locality", "signal_strength_dbm", "latency_ms"),
    limits=(
        ValidationRule(
            "signal_range",
            "signal_strength_dbm",
            f"BETWEEN {scores.WEAKEST_SIGNAL_DBM} AND {scores.STRONGEST_SIGNAL_DBM}",
        ),
        ValidationRule("latency", "latency_ms", "> 0"),
        ValidationRule("throughput", "throughput_mbps", ">= 0"),
    ),
    project=_signal_columns,
)

SESSIONS = Cleaning(
    name="network_performance",
    feed=feeds.NETWORK_SESSIONS,
    key=("event_timestamp", "location", "device_model"),
    parse_key=_parse_event_time,
    filled=("event_timestamp", "location", "download_mbps", "latency_ms"),
    limits=(
        ValidationRule("latency", "latency_ms", "> 0"),
        ValidationRule("download", "download_mbps", "> 0"),
    ),
    project=_session_columns,
)

# Sessions from the incremental batches that include a Net Promoter Score.
SCORED_SESSIONS = dataclasses.replace(
    SESSIONS, feed=feeds.SESSION_INCREMENTS, carried=("nps_score",)
)

CUSTOMERS = Cleaning(
    name="customer",
    feed=feeds.SUBSCRIBERS,
    key=("trimmed_id",),
    parse_key=lambda: {"trimmed_id": F.trim("customer_id")},
    filled=("customer_id",),
    limits=(ValidationRule("charges", "monthly_charges", "> 0"),),
    project=_customer_columns,
)

# Month-end billing snapshots, each cleaned independently.
CUSTOMER_MONTHS = dataclasses.replace(
    CUSTOMERS,
    name="customer_months",
    feed=feeds.SUBSCRIBER_SNAPSHOTS,
    key=("trimmed_id", "snapshot_date"),
    carried=("snapshot_date", "multiple_lines"),
)


def is_valid_event() -> Column:
    """Return true for a live event with a finite, positive latency and download speed; otherwise false or null."""
    return (parsing.finite("latency_ms") > 0) & (parsing.finite("download_mbps") > 0)


def clean_events(events: DataFrame) -> DataFrame:
    """Filter to valid live events and classify them like batch rows. Stateless, so it works in streaming and batch."""
    columns = (
        (
            parsing.finite(field.name).alias(field.name)
            if field.dataType == feeds.DOUBLE
            else field.name
        )
        for field in feeds.NETWORK_EVENTS.schema
    )
    labels = {
        "signal_category": bands.signal_category("signal_strength_dbm"),
        "performance_tier": bands.performance_tier("download_mbps"),
    }
    return events.filter(is_valid_event()).select(*columns).withColumns(labels)


def with_silver_timestamp(rows: DataFrame) -> DataFrame:
    """Add the silver processing timestamp column."""
    return rows.withColumn(SILVER_TIMESTAMP_COLUMN, F.current_timestamp())
