"""Test each predefined query against its SQL definition, or against brute force where SQL cannot express it."""

from __future__ import annotations

import inspect
import math

import pytest

from cellmart.jobs.star import DIMENSIONS, FACTS
from cellmart.queries import (
    changes,
    dashboards,
    insights,
    layers,
    quality,
    star,
    streams,
    upkeep,
)
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    is_count_within_tolerance,
    is_percentile,
)

QUERIES = [
    query
    for module in (
        layers,
        quality,
        changes,
        upkeep,
        star,
        dashboards,
        insights,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
]

# Surrogate key columns, whose exact values are unspecified. The first column of each entry must be unique.
SURROGATE_KEYS = {
    star.dim_network_cell: ("cell_key",),
    star.dim_device: ("device_key",),
    star.dim_customer: ("customer_key",),
    star.fact_network_performance: ("perf_id", "cell_key", "device_key"),
    star.star_incremental_load: ("perf_id", "cell_key", "device_key"),
    star.fact_signal_metrics: ("signal_id", "cell_key"),
    star.fact_customer_usage: ("usage_id", "customer_key"),
}

ASCENDING_SORT_KEYS = {
    dashboards.dash_net_latency_series: ("event_date", "event_hour", "location"),
    dashboards.dash_net_throughput: ("event_date", "network_type"),
    dashboards.dash_net_peak_hour: ("hour_of_day",),
    dashboards.dash_net_vonr: ("event_date",),
    dashboards.dash_sig_over_time: ("event_date", "network_type"),
    dashboards.dash_cust_revenue_band: ("avg_monthly_charges",),
    star.star_daily_latency: ("date_actual", "network_type"),
    star.star_peak_hours: ("hour",),
    star.star_hourly_volume: ("time_key",),
}
DESCENDING_SORT_KEYS = {
    dashboards.dash_net_drops: ("avg_drop_rate_pct",),
    dashboards.dash_net_health_top20: ("avg_health_score",),
    dashboards.dash_net_carriers: ("avg_download_mbps",),
    dashboards.dash_sig_scatter: ("signal_strength_dbm",),
    dashboards.dash_sig_distribution: ("avg_signal_score",),
    dashboards.dash_sig_throughput_by_category: ("avg_throughput_mbps",),
    dashboards.dash_sig_instruments: ("delta_bb60c_srsran",),
    dashboards.dash_cust_contract: ("churn_rate_pct",),
    dashboards.dash_cust_clv: ("avg_clv",),
    dashboards.dash_cust_internet: ("churn_rate_pct",),
    dashboards.dash_cust_risk_tier: ("actual_churn_rate_pct",),
    dashboards.dash_cust_revenue_at_risk: ("monthly_revenue_at_risk",),
    star.star_churn_by_segment: ("churn_rate_pct",),
}

_TESTED_QUERIES = set()


def parametrize_queries(*queries):
    _TESTED_QUERIES.update(queries)
    return pytest.mark.parametrize("query", queries)


@pytest.mark.parametrize("query", [*ASCENDING_SORT_KEYS, *DESCENDING_SORT_KEYS])
def test_report_is_ordered_by_sort_keys(exports, query):
    columns = (ASCENDING_SORT_KEYS | DESCENDING_SORT_KEYS)[query]
    keys = [
        [(row[name] is not None, row[name]) for name in columns]
        for row in exports.result(query)
    ]
    assert keys == sorted(keys, reverse=query in DESCENDING_SORT_KEYS)


@parametrize_queries(*SURROGATE_KEYS)
def test_star_table_matches_sql_definition_and_has_valid_surrogate_keys(exports, query):
    rows = exports.result(query)
    keys = SURROGATE_KEYS[query]
    rows_without_keys = [
        {name: value for name, value in row.items() if name not in keys} for row in rows
    ]
    assert_same_rows(
        rows_without_keys, exports.defined(f"{query.__name__}_without_keys")
    )
    assert len({row[keys[0]] for row in rows}) == len(rows)
    assert all(row[key] is not None for row in rows for key in keys)


@parametrize_queries(star.star_refresh)
def test_star_refresh_loads_all_tables_with_foreign_keys_and_comments(exports, query):
    report = exports.result(query)
    counts = [
        {name: row[name] for name in ("table_name", "row_count", "linked_rows")}
        for row in report
    ]
    assert_same_rows(counts, exports.defined("star_row_counts"))
    comments_by_table = {
        row["table_name"]: (
            row["table_comment"],
            set(row["commented_columns"].split(",")),
        )
        for row in report
    }
    assert comments_by_table == {
        table.spec.name: (table.spec.comment, set(table.comments))
        for table in (*DIMENSIONS, *FACTS)
    }


@parametrize_queries(insights.latency_benchmark_5g)
def test_latency_benchmark_reports_correct_percentiles(exports, query):
    sessions_5g = [
        row
        for row in exports.defined("sessions_by_generation")
        if row["generation"] == "5G"
    ]
    sessions, result = (
        group_rows(rows, "location", "carrier")
        for rows in (sessions_5g, exports.result(query))
    )
    assert result.keys() == sessions.keys()
    for key, (row,) in result.items():
        latencies = [session["latency_ms"] for session in sessions[key]]
        assert row["sessions"] == len(latencies)
        assert all(
            is_percentile(row[f"p{percentile}_latency_ms"], latencies, percentile)
            for percentile in (50, 95, 99)
        )
        assert row["meets_benchmark"] == (
            row["p50_latency_ms"] < 10 and row["p99_latency_ms"] < 30
        )


@parametrize_queries(insights.jitter_distribution)
def test_jitter_distribution_reports_correct_percentiles(exports, query):
    sessions_with_jitter = [
        row
        for row in exports.defined("sessions_by_generation")
        if row["jitter_ms"] is not None
    ]
    sessions, curves = (
        group_rows(rows, "generation", "carrier")
        for rows in (sessions_with_jitter, exports.result(query))
    )
    assert curves.keys() == sessions.keys()
    for key, curve in curves.items():
        jitters = [session["jitter_ms"] for session in sessions[key]]
        assert sorted(point["percentile"] for point in curve) == list(range(1, 100))
        assert {point["sessions"] for point in curve} == {len(jitters)}
        assert all(
            is_percentile(point["jitter_ms"], jitters, point["percentile"])
            for point in curve
        )


@parametrize_queries(insights.network_kpi_rollup)
def test_daily_and_monthly_rollups_match_brute_force(exports, query):
    period_rows = [
        row | {"grain": grain, "period": period}
        for row in exports.defined("silver_network_performance")
        for grain, period in (
            ("day", row["event_date"]),
            ("month", row["event_timestamp"].strftime("%Y-%m")),
        )
    ]
    group_columns = ("grain", "period", "location", "network_type")
    expected = group_rows(period_rows, *group_columns)
    result = group_rows(exports.result(query), *group_columns)
    assert result.keys() == expected.keys()
    for group, (row,) in result.items():
        values = {
            name: [session[name] for session in expected[group]]
            for name in expected[group][0]
        }
        count = len(expected[group])
        assert row["total_sessions"] == count
        assert row["dropped_connections"] == values["dropped_connection"].count(True)
        assert row["avg_download_mbps"] == pytest.approx(
            sum(values["download_mbps"]) / count
        )
        assert row["avg_latency_ms"] == pytest.approx(sum(values["latency_ms"]) / count)
        assert is_percentile(row["p95_latency_ms"], values["latency_ms"], 95)
        assert is_count_within_tolerance(row["unique_devices"], values["device_model"])


@parametrize_queries(streams.stream_progress)
def test_stream_progress_accounts_for_every_event(exports, query):
    input_count = len(exports.defined("stream_bronze"))
    report = {row["hop"]: row for row in exports.result(query)}
    assert report.keys() == {"bronze", "silver"}
    for hop, row in report.items():
        assert (row["input_rows"], row["stored_rows"]) == (
            input_count,
            len(exports.defined(f"stream_{hop}")),
        )
        assert (row["batches"] > 0) == (input_count > 0)
        assert (
            row["input_rows_per_second"] >= 0 and row["processed_rows_per_second"] >= 0
        )
        assert row["status_message"] and not row["is_active"]


def _get_risk_factors(customer):
    tenure = (
        math.inf if customer["tenure_months"] is None else customer["tenure_months"]
    )
    indicators = {
        "intercept": True,
        "month_to_month": customer["contract_type"] == "Month-to-month",
        "tenure_to_6": tenure <= 6,
        "tenure_7_to_12": 7 <= tenure <= 12,
        "charges_over_70": customer["monthly_charges"] > 70,
        "fiber": customer["internet_service"] == "Fiber optic",
    }
    return [term for term, is_present in indicators.items() if is_present]


@parametrize_queries(insights.churn_risk_refit)
def test_regularised_loss_gradient_is_zero_at_refitted_weights(exports, query):
    fitted = {row["term"]: row for row in exports.result(query)}
    weights = {term: math.log(row["odds_ratio"]) for term, row in fitted.items()}
    gradient = dict(weights)
    counts = dict.fromkeys(weights, 0)
    for customer in exports.defined("silver_customer"):
        terms = _get_risk_factors(customer)
        error = (
            1 / (1 + math.exp(-sum(weights[term] for term in terms)))
            - customer["churn"]
        )
        for term in terms:
            gradient[term] += error
            counts[term] += 1
    assert list(gradient.values()) == pytest.approx([0] * 6, abs=1e-8)
    assert {term: row["customers"] for term, row in fitted.items()} == counts


def _assert_scores_exactly(rows, probability_column, expected):
    assert all(0 <= row[probability_column] <= 1 for row in rows)
    assert_same_rows(
        [
            {name: row[name] for name in row if name != probability_column}
            for row in rows
        ],
        expected,
    )


@parametrize_queries(insights.churn_model)
def test_churn_model_scores_every_customer(exports, query):
    passthrough_columns = ("customer_id", "churn", "churn_risk_score")
    expected = [
        {name: row[name] for name in passthrough_columns}
        for row in exports.defined("silver_customer")
    ]
    _assert_scores_exactly(exports.result(query), "churn_probability", expected)


@parametrize_queries(insights.drop_risk_model)
def test_drop_model_scores_every_session_at_or_after_cutoff(exports, query):
    passthrough_columns = (
        "event_timestamp",
        "location",
        "device_model",
        "dropped_connection",
    )
    expected = [
        {name: row[name] for name in passthrough_columns}
        for row in exports.defined("silver_network_performance")
        if row["event_timestamp"] >= insights.TRAINING_CUTOFF
    ]
    _assert_scores_exactly(exports.result(query), "drop_probability", expected)
