"""Tests for gold tables, dashboards and reports against hand-calculated results on a small dataset.

The input covers rounding of halves, tie-breaking, null keys, and sessions a second apart across the 30-day cutoff.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from cellmart.jobs import dashboards, tables
from cellmart.plans import silver, star
from cellmart.plans.insights import network
from cellmart.queries import dashboards as ready_made
from cellmart.queries.exports import REPORT_DATE
from cellmart.session import materialize
from cellmart.sources import feeds
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.rows import (
    frame,
    minutes_after_noon,
    reading,
    session,
    subscriber,
    write_parquet,
)

TODAY = "2025-05-28"
BORDER = "2025-04-28"
BEFORE = "2025-04-27"
NEW = "New (0-6m)"
GROWING = "Growing (7-24m)"
MID = "Mid ($30-70)"
HIGH = "High ($70+)"

RAW_ROWS = {
    tables.SESSIONS: [
        session(minutes_after_noon(0), download_mbps=100.0, latency_ms=10.0),
        session(
            minutes_after_noon(1),
            download_mbps=100.01,
            latency_ms=10.01,
            dropped_connection="True",
            vonr_enabled="False",
        ),
        session(minutes_after_noon(60)),
        session(datetime(2025, 4, 28, tzinfo=UTC), network_type="4G", carrier=None),
        session(datetime(2025, 4, 27, 23, 59, 59, tzinfo=UTC), location="Abbey"),
    ],
    tables.SIGNAL: [
        reading(minutes_after_noon(0), signal_strength_dbm=-80.0),
        reading(
            minutes_after_noon(1),
            signal_strength_dbm=-80.01,
            bb60c_dbm=-84.01,
            throughput_mbps=50.01,
        ),
        reading(
            minutes_after_noon(60),
            signal_strength_dbm=-100.0,
            bb60c_dbm=0.0,
            throughput_mbps=10.0,
        ),
        reading(
            locality="Abbey",
            network_type=None,
            signal_strength_dbm=-100.01,
            throughput_mbps=10.0,
            srsran_dbm=-90,
        ),
    ],
    tables.CUSTOMERS: [
        subscriber("a", churn="Yes"),
        subscriber("b", monthly_charges=50.01, streaming_tv="Yes", partner="Yes"),
        subscriber(
            "c",
            contract_type=None,
            internet_service="Fiber optic",
            tenure_months=6,
            monthly_charges=70.0,
        ),
        subscriber("d", gender="Male", payment_method="Cash", tech_support="Yes"),
    ],
}

EXPECTED_DATASETS = {
    "dash_net_latency_series": [
        (BORDER, 0, f"{BORDER} 00:00", "Northgate", "4G", None, 20, 20, 20),
        (
            TODAY,
            12,
            f"{TODAY} 12:00",
            "Northgate",
            "5G",
            "Aircall",
            10.01,
            10.01,
            10.01,
        ),
        (TODAY, 13, f"{TODAY} 13:00", "Northgate", "5G", "Aircall", 20, 20, 20),
    ],
    "dash_net_throughput": [
        (BORDER, "4G", 200, 20, 200, 100),
        (TODAY, "5G", 150.01, 20, 200, 150),
    ],
    "dash_net_drops": [
        ("Northgate", "5G", "Aircall", 25, 1, 3, 2),
        ("Northgate", "4G", None, 0, 0, 1, 2),
    ],
    "dash_net_health_top20": [
        ("Abbey", "5G", "Aircall", 53.88, 34.4, 200, 20, 0),
        ("Northgate", "4G", None, 53.88, 34.4, 200, 20, 0),
        ("Northgate", "5G", "Aircall", 3.28, 33.9, 150.01, 15.01, 25),
    ],
    "dash_net_peak_hour": [
        (0, 20, 200, 0, 1, 34.4),
        (12, 10.01, 100.01, 50, 2, 33.4),
        (13, 20, 200, 0, 1, 34.4),
        (23, 20, 200, 0, 1, 34.4),
    ],
    "dash_net_carriers": [
        (None, "4G", 200, 20, 0, 100, 4, 1),
        ("Aircall", "5G", 150.01, 15.01, 25, 75, 4, 3),
    ],
    "dash_net_vonr": [(BEFORE, "5G", 100, 1), (TODAY, "5G", 75, 3)],
    "kpi_network_summary": [(166.7, 16.7, 16.67, 34.07, 4, 1, 1)],
    "dash_sig_scatter": [
        (TODAY, 12, "Northgate", "5G", -80.01, 50.01, 40, 2, "Good"),
        (TODAY, 13, "Northgate", "5G", -100, 10, 40, 1, "Fair"),
        (TODAY, 12, "Abbey", None, -100.01, 10, 40, 1, "Poor"),
    ],
    "dash_sig_distribution": [
        (TODAY, 12, "Northgate", "5G", 50, 50, 0, 0, 60, 2),
        (TODAY, 13, "Northgate", "5G", 0, 0, 100, 0, 40, 1),
        (TODAY, 12, "Abbey", None, 0, 0, 0, 100, 39.99, 1),
    ],
    "dash_sig_over_time": [
        (TODAY, None, -100.01, 39.99, 0, 1),
        (TODAY, "5G", -90.01, 50, 50, 3),
    ],
    "dash_sig_throughput_by_category": [
        ("Good (-80 to -90dBm)", 50.01, 40, 1, 2),
        ("Fair (-90 to -100dBm)", 10, 40, 1, 1),
        ("Poor (<-100dBm)", 10, 40, 1, 1),
    ],
    "dash_sig_instruments": [
        (TODAY, 12, "Abbey", None, -100.01, -84, -90, 0, 6),
        (TODAY, 12, "Northgate", "5G", -80.01, -84.01, -86, 0, 1.99),
    ],
    "kpi_signal_summary": [(-93.3, 46.7, 33.3, 33.33, 4, 2)],
    "dash_cust_contract": [
        ("One year", 3, 1, 25, 75, 50.01, 600.03),
        (None, 1, 0, 0, 100, 70, 420),
    ],
    "dash_cust_revenue_band": [
        (MID, 3, 1, 25, 50.01, 600.03, 40),
        (HIGH, 1, 0, 0, 70, 420, 60),
    ],
    "dash_cust_clv": [
        (GROWING, "One year", 3, 600.03, 1800.12, 50.01, 25),
        (NEW, None, 1, 420, 420, 70, 0),
    ],
    "dash_cust_internet": [
        ("DSL", 3, 1, 25, 50.01, 25, 50),
        ("Fiber optic", 1, 0, 0, 70, 0, 0),
    ],
    "dash_cust_risk_tier": [
        ("Critical", 1, 2, 50, 50.01, 100.02),
        ("Low", 2, 2, 0, 60, 120),
    ],
    "dash_cust_revenue_at_risk": [
        (
            "One year",
            "DSL",
            "Direct debit",
            GROWING,
            2,
            1,
            50,
            50.01,
            600.06,
            "Critical",
        ),
        (None, "Fiber optic", "Direct debit", NEW, 1, 0, 0, 0, 420, "Low"),
        ("One year", "DSL", "Cash", GROWING, 1, 0, 0, 0, 600, "Low"),
    ],
    "kpi_customer_summary": [(4, 1, 25, 75, 56.67, 540.02, 220.02)],
}


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_rows(df)]


@pytest.fixture(scope="module")
def cleaned(spark):
    return {
        pipeline: materialize(
            pipeline.cleaning.clean(frame(spark, pipeline.cleaning.feed, rows)),
            "silver",
        )
        for pipeline, rows in RAW_ROWS.items()
    }


@pytest.fixture(scope="module")
def gold(cleaned):
    return {
        mart: materialize(mart.aggregate(cleaned[mart.lane]), "gold")
        for mart in tables.MARTS
    }


@pytest.mark.parametrize(
    "data_set", dashboards.DATASETS, ids=lambda data_set: data_set.name
)
def test_dashboard_dataset_matches_expected_rows(gold, data_set):
    assert (
        collect_tuples(data_set.compute(gold[data_set.mart], REPORT_DATE))
        == EXPECTED_DATASETS[data_set.name]
    )


def test_date_filter_pushdown_preserves_cutoff(spark, tmp_path):
    write_parquet(
        tmp_path / "network_sessions.parquet",
        feeds.NETWORK_SESSIONS,
        RAW_ROWS[tables.SESSIONS],
    )
    assert (
        collect_tuples(ready_made.dash_net_latency_series(spark, str(tmp_path)))
        == EXPECTED_DATASETS["dash_net_latency_series"]
    )


def test_gold_aggregates_for_two_row_groups(gold):
    assert collect_tuples(
        gold[tables.SIGNAL_QUALITY].filter("measurement_count = 2")
    ) == [
        (
            TODAY,
            12,
            "Northgate",
            "5G",
            -80.01,
            -80,
            -80.01,
            60,
            50.01,
            40,
            60,
            2,
            50,
            50,
            0,
            0,
            -84.01,
            -86,
            0,
        )
    ]
    assert collect_tuples(
        gold[tables.CUSTOMER_EXPERIENCE].filter("customer_count = 2")
    ) == [
        (
            "One year",
            "DSL",
            GROWING,
            MID,
            "female",
            2,
            50.01,
            100.01,
            600,
            600.06,
            1200.12,
            1,
            50,
            50,
            12,
            50,
            0,
            40,
        )
    ]
    assert collect_tuples(
        gold[tables.CHURN_ANALYSIS].filter("total_customers = 2")
    ) == [
        (
            "One year",
            "DSL",
            "Direct debit",
            GROWING,
            2,
            1,
            50.01,
            12,
            600.06,
            50,
            40,
            0,
            1,
            2,
            "Critical",
        )
    ]


def test_star_schema_session_reports(spark, cleaned):
    sessions_df = cleaned[tables.SESSIONS]
    readings_df = cleaned[tables.SIGNAL]
    dim_time_df = star.dim_time(spark)
    session_facts_df = star.build_session_facts(sessions_df)
    dim_cell_df = star.build_dim_network_cell(
        sessions_df, readings_df, frame(spark, feeds.CELL_SITES, [])
    )
    expected_daily_latency = [
        (date(2025, 4, 27), "5G", "Aircall", 20, 200, 1),
        (date(2025, 4, 28), "4G/LTE", None, 20, 200, 1),
        (date(2025, 5, 28), "5G", "Aircall", 13.34, 133.34, 3),
    ]
    assert (
        collect_tuples(
            star.daily_latency(session_facts_df, dim_time_df, dim_cell_df, 2025)
        )
        == expected_daily_latency
    )
    assert (
        collect_tuples(star.daily_latency_from_sessions(sessions_df, 2025))
        == expected_daily_latency
    )
    assert collect_tuples(star.peak_hours(session_facts_df, dim_time_df)) == [
        (0, "Monday", False, 20, 200, 0),
        (12, "Wednesday", True, 10.01, 100.01, 50),
        (13, "Wednesday", True, 20, 200, 0),
        (23, "Sunday", False, 20, 200, 0),
    ]
    daily_volume_df = (
        star.hourly_volume(
            session_facts_df, star.build_signal_facts(readings_df), dim_time_df
        )
        .groupBy("month", "day_of_month")
        .sum()
    )
    assert collect_sorted_values(
        daily_volume_df, "month", "day_of_month", "sum(sessions)", "sum(readings)"
    ) == [
        *[(4, 26, 0, 0), (4, 27, 1, 0), (4, 28, 1, 0), (4, 29, 0, 0)],
        *[(5, 27, 0, 0), (5, 28, 3, 4), (5, 29, 0, 0)],
    ]


def test_star_schema_churn_report(spark):
    rows = [
        row | {"snapshot_date": date(2025, 4, 30)} for row in RAW_ROWS[tables.CUSTOMERS]
    ]
    superseded_row = subscriber(
        "a", snapshot_date=date(2025, 3, 31), internet_service="No"
    )
    customer_months_df = silver.CUSTOMER_MONTHS.clean(
        frame(spark, feeds.SUBSCRIBER_SNAPSHOTS, [*rows, superseded_row])
    )
    dim_customer_df = star.build_dim_customer(customer_months_df)
    assert collect_tuples(
        star.churn_by_segment(
            star.build_usage_facts(customer_months_df, dim_customer_df), dim_customer_df
        )
    ) == [
        ("DSL", "One year", GROWING, 3, 1, 50, 33.33),
        ("Fiber optic", None, NEW, 1, 0, 70, 0),
    ]


def test_network_insights_weight_sessions_equally(cleaned):
    sessions_df = cleaned[tables.SESSIONS]
    assert collect_sorted_values(
        network.by_daypart(sessions_df),
        "daypart",
        "sessions",
        "latency_vs_night",
        "drops_vs_morning",
    ) == [
        ("afternoon", 3, pytest.approx(40.01 / 3 / 20), None),
        ("night", 2, 1, None),
    ]
    comparison_5g_df = network.generations_compared(sessions_df).filter(
        "generation = '5G'"
    )
    assert collect_sorted_values(
        comparison_5g_df, "location", "sessions", "download_ratio", "drop_ratio"
    ) == [
        (None, 4, pytest.approx(600.01 / 4 / 200), None),
        ("Abbey", 1, None, None),
        ("Northgate", 3, pytest.approx(400.01 / 3 / 200), None),
    ]
    congestion_rows = collect_sorted_values(
        network.by_congestion(sessions_df),
        "generation",
        "drop_rate_pct",
        "latency_vs_low",
    )
    assert congestion_rows == [("4G/LTE", 0, 1), ("5G", 25, 1)]
    vonr_rows = collect_sorted_values(
        network.vonr_penetration(sessions_df),
        "event_date",
        "sessions_5g",
        "vonr_sessions",
    )
    assert vonr_rows == [(BEFORE, 1, 1), (TODAY, 3, 2)]
