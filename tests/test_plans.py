"""Tests for the physical plan properties that keep queries fast on tables much larger than the test data."""

from __future__ import annotations

import re

import pytest

from cellmart.jobs import dashboards, tables
from cellmart.plans import audit, quality, silver, star
from cellmart.queries import dashboards as ready_made
from cellmart.queries.exports import REPORT_DATE, Exports
from cellmart.queries.star import star_daily_latency
from cellmart.session import materialize
from tests.support.compare import get_physical_plan


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return Exports(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def stored_silver(sample):
    return {
        pipeline: materialize(sample.cleaned(pipeline.cleaning), "silver")
        for pipeline in tables.FEED_PIPELINES
    }


@pytest.fixture(scope="module")
def stored_gold(stored_silver):
    return {
        mart: materialize(mart.aggregate(stored_silver[mart.lane]), "gold")
        for mart in tables.MARTS
    }


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    ("cleaning", "pushed"),
    [
        (silver.SIGNAL, "GreaterThanOrEqual(signal_strength_dbm,-140.0)"),
        (silver.SESSIONS, "GreaterThan(download_mbps,0.0)"),
        (silver.CUSTOMERS, "GreaterThan(monthly_charges,0.0)"),
    ],
)
def test_cleaning_pushes_down_filters_with_one_scan_and_one_shuffle(
    sample, cleaning, pushed
):
    cleaned_df = sample.cleaned(cleaning)
    assert (
        get_plan_operators(cleaned_df).count("Scan"),
        get_plan_operators(cleaned_df).count("Exchange"),
    ) == (1, 1)
    assert pushed in get_physical_plan(cleaned_df)


def test_timestamp_is_parsed_once(sample):
    assert get_physical_plan(sample.sessions).count("RLIKE") == 1


def test_stage_funnel_uses_one_scan_of_validated_columns(sample):
    (scanned_columns,) = get_scanned_columns(
        audit.compute_stage_funnel(sample.raw(silver.SIGNAL.feed), silver.SIGNAL)
    )
    assert scanned_columns == {
        "timestamp_raw",
        "locality",
        "signal_strength_dbm",
        "latency_ms",
        "throughput_mbps",
    }


@pytest.mark.parametrize(
    "lane", tables.FEED_PIPELINES, ids=lambda pipeline: pipeline.cleaning.name
)
def test_quality_suite_uses_one_value_scan_and_one_key_scan(stored_silver, lane):
    value_columns, key_columns = get_scanned_columns(
        quality.check_silver(lane.silver.name, stored_silver[lane])
    )
    assert len(value_columns) <= 8 and len(key_columns) <= 3


@pytest.mark.parametrize("mart", tables.MARTS, ids=lambda mart: mart.gold.name)
def test_gold_aggregation_shuffles_materialized_silver_once(stored_silver, mart):
    assert (
        get_plan_operators(mart.aggregate(stored_silver[mart.lane])).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "name", [data_set.name for data_set in dashboards.DATASETS if data_set.recent]
)
def test_recent_dashboard_datasets_push_down_date_filter(sample, name):
    plan = get_physical_plan(getattr(ready_made, name)(sample.spark, sample.folder))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp_raw,2025-04-28\)", plan
    )


def test_daily_latency_scans_only_sessions_and_pushes_down_year_start(sample):
    report_df = star_daily_latency(sample.spark, sample.folder)
    assert [path.rpartition("/")[2] for path in report_df.inputFiles()] == [
        "network_sessions.parquet"
    ]
    assert get_plan_operators(report_df).count(
        "Scan"
    ) == 1 and "GreaterThanOrEqual(timestamp_raw,2025-01-01)" in get_physical_plan(
        report_df
    )


def test_large_facts_derive_keys_without_join_or_shuffle(stored_silver):
    for fact_df in (
        star.build_session_facts(stored_silver[tables.SESSIONS]),
        star.build_signal_facts(stored_silver[tables.SIGNAL]),
    ):
        assert set(get_plan_operators(fact_df)) <= {
            "Scan",
            "ColumnarToRow",
            "Filter",
            "Project",
        }


def test_dim_device_scans_only_session_key_and_filter_columns(sample):
    session_columns, _ = get_scanned_columns(
        star.build_dim_device(sample.sessions, sample.device_catalog)
    )
    assert session_columns == {
        "timestamp_raw",
        "location",
        "download_mbps",
        "latency_ms",
        "device_model",
    }


@pytest.mark.parametrize(
    "data_set", dashboards.DATASETS, ids=lambda data_set: data_set.name
)
def test_dashboard_dataset_uses_one_column_pruned_gold_scan(stored_gold, data_set):
    gold_df = stored_gold[data_set.mart]
    result_df = data_set.compute(gold_df, REPORT_DATE)
    (scanned_columns,) = get_scanned_columns(result_df)
    assert scanned_columns < set(gold_df.columns)
    assert not re.search(
        "Join|Cartesian|Python|Window", " ".join(get_plan_operators(result_df))
    )
    if data_set.name in ("dash_net_health_top20", "dash_cust_revenue_at_risk"):
        assert "TakeOrderedAndProject" in get_plan_operators(result_df)
