"""Tests for column functions: banding, scoring, parsing, date parts and exact rounding."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellmart.functions import (
    bands,
    with_pushdown_barrier,
    exact,
    alias_columns,
    parsing,
    scores,
    sketches,
    utc,
)
from tests.support.compare import (
    is_count_within_tolerance,
    is_percentile,
    get_physical_plan,
    collect_rows,
)


def evaluate(spark, column_fn, *input_columns):
    """Apply a column function to lists of values, one list per argument."""
    df = spark.createDataFrame(
        pa.table({f"x{index}": values for index, values in enumerate(input_columns)})
    )
    return [
        row["y"] for row in collect_rows(df.select(column_fn(*df.columns).alias("y")))
    ]


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


CASES = {
    "signal_category": (
        bands.signal_category,
        {
            -75.0: "Excellent",
            -80.0: "Excellent",
            -80.01: "Good",
            -90.0: "Good",
            -100.0: "Fair",
            -105.0: "Poor",
        },
    ),
    "missing_signal": (bands.signal_category, {-130.0: "Poor", None: "Poor"}),
    "signal_range": (
        bands.signal_range,
        {-80.0: "Excellent (>-80dBm)", -100.5: "Poor (<-100dBm)"},
    ),
    "performance_tier": (
        bands.performance_tier,
        {
            600.0: "Ultra",
            500.0: "Ultra",
            499.99: "High",
            100.0: "High",
            25.0: "Medium",
            24.99: "Low",
        },
    ),
    "tenure_segment": (
        bands.tenure_segment,
        {
            3: "New (0-6m)",
            6: "New (0-6m)",
            7: "Growing (7-24m)",
            48: "Established (25-48m)",
            None: "Loyal (48m+)",
        },
    ),
    "revenue_segment": (
        bands.revenue_segment,
        {29.99: "Low (<$30)", 30.0: "Mid ($30-70)", 70.0: "High ($70+)"},
    ),
    "churn_risk_tier": (
        bands.churn_risk_tier,
        {50.0: "Critical", 30.0: "High", 15.0: "Medium", 14.99: "Low"},
    ),
    "daypart": (
        bands.daypart,
        {5: "night", 6: "morning", 12: "afternoon", 20: "evening_peak", 21: "night"},
    ),
    "drop_rate_grade": (
        bands.drop_rate_grade,
        {
            1.99: "excellent",
            2.0: "acceptable",
            5.0: "acceptable",
            5.01: "poor",
            None: "unknown",
        },
    ),
    "generation": (
        bands.generation,
        {
            "5g nsa": "5G",
            "5G SA": "5G",
            "Lte": "4G/LTE",
            "3g": "3G",
            " 5G": " 5G",
            "WiFi": "WiFi",
            None: None,
        },
    ),
    "signal_score": (
        scores.signal_score,
        {-140.0: 0.0, -90.0: 50.0, -40.0: 100.0, -138.995: 1.01, None: None},
    ),
    "non_empty": (parsing.non_empty, {"": None, " ": " ", "a": "a"}),
    "finite": (
        parsing.finite,
        {math.nan: None, math.inf: None, -math.inf: None, -1e308: -1e308},
    ),
    "flag": (
        parsing.flag,
        {
            "True": True,
            "False": False,
            " y\t": True,
            "0": False,
            "unknown": None,
            "": None,
        },
    ),
    "is_yes": (
        parsing.is_yes,
        {"Yes": True, "YES": True, "No": False, " Yes": False, None: False},
    ),
    "amount": (
        parsing.amount,
        {
            "1234.56": 1234.56,
            " ": None,
            "1 234.50": 1234.5,
            "12,50": None,
            "NaN": None,
            "1e999": None,
        },
    ),
    "decimal_number": (
        parsing.decimal_number,
        {
            "-.5": -0.5,
            "+1E2": 100.0,
            "5d": None,
            "0x1p3": None,
            "Infinity": None,
            "-87 dBm": None,
        },
    ),
    "rounded": (
        exact.rounded,
        {
            1.005: 1.01,
            -1.005: -1.01,
            2.675: 2.68,
            0.125: 0.13,
            1.0049999: 1.0,
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_known_values(spark, name):
    column_fn, expected = CASES[name]
    assert evaluate(spark, column_fn, list(expected)) == list(expected.values())


def test_lifetime_value_is_charges_times_tenure(spark):
    values = evaluate(
        spark,
        scores.lifetime_value,
        [50.0, 100.0, 25.0, 0.335, 9.0],
        [12, 6, 24, 3, None],
    )
    assert values == [600.0, 600.0, 600.0, 1.01, None]


def test_churn_risk_score_is_additive_and_never_null(spark):
    contracts = ["Month-to-month", "Two year", "month-to-month", None]
    services = ["Fiber optic", "DSL", "No", None]
    risk_scores = evaluate(
        spark,
        scores.churn_risk_score,
        contracts,
        [6, 13, 12, None],
        [70.01, 70.0, 5.0, None],
        services,
    )
    assert risk_scores == [100.0, 25.0, 40.0, 25.0]


def test_quality_index_and_health_score_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    a, b, c, d = (
        [Decimal(rng.randrange(-5_000, 300_000)) / 100 for _ in range(3_000)]
        for _ in range(4)
    )
    double_columns = [list(map(float, column)) for column in (a, b, c, d)]
    assert evaluate(spark, scores.network_quality_index, *double_columns[:3]) == [
        round_to_cents(((100 - latency) * 30 + download * 4 + (10 - jitter) * 30) / 100)
        for latency, download, jitter in zip(a, b, c, strict=True)
    ]
    assert evaluate(spark, scores.network_health_score, *double_columns) == [
        round_to_cents(
            (
                (100 - latency) * 250
                + download * 35
                + (100 - 10 * drop_rate) * 200
                + quality * 200
            )
            / 1000
        )
        for latency, download, drop_rate, quality in zip(a, b, c, d, strict=True)
    ]


@pytest.mark.parametrize("tasks", [1, 7])
def test_aggregates_match_decimal_arithmetic_regardless_of_partitioning(spark, tasks):
    rng, groups = random.Random(2), defaultdict(list)
    for _ in range(6_000):
        groups[rng.randrange(2_000)].append(
            Decimal(rng.randrange(-(10**7), 10**7)) / rng.choice([100, 1000])
        )
    rows = [
        {"group": group, "value": float(value)}
        for group, values in groups.items()
        for value in values
    ]
    measures = alias_columns(
        mean=exact.mean("value"),
        total=exact.total("value"),
        share=exact.percent_where(F.col("value") > 0),
    )
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(tasks)

    for row in collect_rows(df.groupBy("group").agg(*measures)):
        values = groups[row["group"]]
        assert row["mean"] == round_to_cents(sum(values) / len(values))
        assert row["total"] == round_to_cents(sum(values))
        assert row["share"] == round_to_cents(
            Decimal(100 * sum(value > 0 for value in values)) / len(values)
        )


def test_large_total_preserves_cent_precision(spark):
    amounts_df = spark.range(1_000_001).select(F.lit(123_456.79).alias("amount"))
    assert amounts_df.agg(exact.total("amount")).first()[0] == 123_456_913_456.79


@pytest.mark.parametrize("tasks", [1, 4])
def test_mean_of_100_million_values_rounds_half_away_from_zero(spark, tasks):
    value = F.when(F.col("id") % 2 == 0, 8000.01).otherwise(8000.02)
    means_df = spark.range(0, 10**8, numPartitions=tasks).agg(
        exact.mean(value), exact.mean(-value)
    )
    assert tuple(means_df.first()) == (8000.02, -8000.02)


def test_very_large_values_have_no_rounding_bias_or_overflow(spark):
    assert evaluate(spark, exact.total, [2e13, 2e13]) == [4e13]
    assert evaluate(spark, exact.total, [1e12 + 0.005, 1.0]) == [1_000_000_000_001.01]
    assert evaluate(spark, exact.mean, [1e303, 3e303, None]) == [2e303]
    assert evaluate(spark, exact.total, [math.inf, 1.0]) == [math.inf]
    assert math.isnan(*evaluate(spark, exact.mean, [math.nan, 1.0]))
    large_values = [1e303, -math.inf, 4e13, 123_456_789_012.345]
    assert evaluate(spark, exact.rounded, large_values) == [
        *large_values[:3],
        123_456_789_012.35,
    ]


def test_product_is_exact_beyond_double_precision(spark):
    def revenue_at_risk(customer_count, charge, rate):
        return exact.product(customer_count, charge, rate, per=100)

    results = evaluate(
        spark,
        revenue_at_risk,
        [900_000_001, 1, 1, 2],
        [99.99, -0.01, None, 1e300],
        [50.0] * 4,
    )
    assert results == [44_995_500_050.0, -0.01, None, pytest.approx(1e300)]


def test_stddev_rounds_half_up_and_requires_two_values(spark):
    assert evaluate(spark, exact.deviation, [10.0, 11.005, 12.01]) == [1.01]
    assert evaluate(spark, exact.deviation, [10.0, None]) == [None]


def test_rounding_does_not_return_negative_zero(spark):
    assert math.copysign(1, *evaluate(spark, exact.rounded, [-0.001])) == 1


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamps_are_utc_in_any_session_time_zone(spark, zone):
    tz_session = spark.newSession()
    tz_session.conf.set("spark.sql.session.timeZone", zone)
    # The first timestamp falls in New York's daylight saving time gap.
    raw_timestamps = [
        "2025-03-09 02:30:00.5",
        "1969-12-31 23:59:59.999999",
        "2025-03-09 02:30:00",
        "2025-02-30 00:00:00.0",
    ]

    def parse_and_apply(column_fn):
        return evaluate(
            tz_session,
            lambda column: column_fn(parsing.parse_utc_timestamp(column)),
            raw_timestamps,
        )

    assert parse_and_apply(lambda timestamp: timestamp)[0] == datetime(
        2025, 3, 9, 2, 30, 0, 500_000, UTC
    )
    assert parse_and_apply(utc.hour_start)[1] == datetime(1969, 12, 31, 23, tzinfo=UTC)
    assert parse_and_apply(utc.date_text) == ["2025-03-09", "1969-12-31", None, None]
    assert parse_and_apply(utc.time_key) == [2025030902, 1969123123, None, None]


def test_pushdown_barrier_prevents_inlining_expression_into_filter(spark):
    digests_df = spark.range(10).withColumn(
        "digest", with_pushdown_barrier(F.sha1(F.col("id").cast("string")))
    )
    assert digests_df.count() == 10
    assert get_physical_plan(digests_df.filter("digest > '8'")).count("sha1(") == 1


def test_sketches_stay_within_error_bounds_for_large_group(spark):
    row_count = 200_000
    values_df = spark.range(0, row_count, numPartitions=16).select(
        (F.col("id") ** 2 % 50_021).alias("value")
    )
    percentiles, distinct_count = values_df.agg(
        sketches.percentiles("value", (1, 50, 95, 99)),
        sketches.estimate_distinct_count("value"),
    ).first()
    population = [number**2 % 50_021 for number in range(row_count)]
    assert all(
        is_percentile(value, population, p)
        for value, p in zip(percentiles, (1, 50, 95, 99), strict=True)
    )
    assert is_count_within_tolerance(distinct_count, population)
