"""Tests for the full refresh, its quality gates, the quality log and dashboard publishing."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from cellmart.jobs import dashboards, layers, quality, refresh, tables
from cellmart.jobs.serving import LATENCY_BY_LOCATION, GoldService
from cellmart.operators import checks
from cellmart.plans.quality import compute_check_trend
from cellmart.sources.feeds import NETWORK_SESSIONS
from cellmart.sources.folders import Folder
from tests.support.compare import get_physical_plan, collect_rows, collect_sorted_values
from tests.support.deliveries import deliver
from tests.support.files import list_data_files, stopping_before_commit
from tests.support.rows import frame, minutes_after_noon, session, subscriber

ROW_COUNTS = {
    "bronze_signal_metrics": 2,
    "bronze_5g_network": 3,
    "bronze_customer_churn": 4,
    "silver_signal_metrics": 2,
    "silver_network_performance": 3,
    "silver_customer": 4,
    "gold_network_kpis": 2,
    "gold_signal_quality": 2,
    "gold_customer_experience": 2,
    "gold_churn_analysis": 1,
}


def counts(report_df):
    return dict(collect_sorted_values(report_df, "table_name", "row_count"))


def versions(warehouse, *layer_names):
    return {
        spec.name: warehouse.table(spec).versions()
        for spec in tables.ALL_TABLES
        if spec.layer in layer_names
    }


def get_batch_ids(warehouse):
    specs = (spec for spec in tables.ALL_TABLES if spec.layer != "gold")
    return {
        batch_id
        for spec in specs
        for batch_id in collect_sorted_values(warehouse.read(spec), "_batch_id")
    }


def test_failed_quality_gate_blocks_downstream_tables_and_leaves_them_unchanged(
    warehouse, tmp_path
):
    valid_result = refresh.full_refresh(warehouse, deliver(tmp_path / "good"))
    assert not valid_result.failed_checks
    assert (
        counts(valid_result.report)
        == counts(layers.count_table_rows(warehouse))
        == ROW_COUNTS
    )
    assert {
        name: warehouse.spark.table(f"{warehouse.database}.{name}").count()
        for name in ROW_COUNTS
    } == ROW_COUNTS

    failure_cases = [
        (
            session(location=None),
            "bronze_5g_network: not_null(location)",
            ("gold", "silver"),
        ),
        (
            session(minutes_after_noon(5), latency_ms=9e3),
            "silver_network_performance: range(latency_ms,[0,2000])",
            ("gold",),
        ),
    ]
    for bad_row, failed_check, blocked_layers in failure_cases:
        versions_before = versions(warehouse, *blocked_layers)
        result = refresh.full_refresh(warehouse, deliver(tmp_path / "bad", [bad_row]))
        blocked_df = result.report.filter("status = 'blocked'")
        assert result.failed_checks == [failed_check]
        assert counts(blocked_df) == dict.fromkeys(versions_before)
        assert versions(warehouse, *blocked_layers) == versions_before

    runs_df = (
        warehouse.spark.table(f"{warehouse.database}.dq_log")
        .groupBy("run_timestamp")
        .count()
    )
    assert [
        check_count
        for _, check_count in collect_sorted_values(runs_df, "run_timestamp", "count")
    ] == [11, 31, 11, 11, 31]


def test_dashboards_read_previous_load_until_interrupted_refresh_resumes(
    warehouse, tmp_path
):
    refresh.full_refresh(warehouse, deliver(tmp_path / "first"))
    initial_batch_ids = get_batch_ids(warehouse)
    raw_dir = deliver(
        tmp_path / "second",
        [session(minutes_after_noon(600))],
        [subscriber("E", contract_type="Two year")],
    )
    with stopping_before_commit(tables.NETWORK_KPIS.gold):
        refresh.full_refresh(warehouse, raw_dir)

    assert warehouse.read(tables.CHURN_ANALYSIS.gold).count() == 2
    assert (
        dashboards.get_consistent_gold_snapshots(warehouse)[tables.CHURN_ANALYSIS]
        .rows()
        .count()
        == 1
    )

    bronze_versions = versions(warehouse, "bronze")
    log_versions = warehouse.table(quality.QUALITY_LOG).versions()
    warehouse.spark.sql(f"DROP TABLE {warehouse.database}.bronze_5g_network")
    resumed = refresh.full_refresh(warehouse, raw_dir)
    assert warehouse.spark.table(f"{warehouse.database}.bronze_5g_network").count() == 4
    assert counts(resumed.report) == counts(layers.count_table_rows(warehouse))
    assert counts(resumed.report)["gold_network_kpis"] == 3
    assert (
        versions(warehouse, "bronze"),
        warehouse.table(quality.QUALITY_LOG).versions(),
    ) == (bronze_versions, log_versions)
    assert (
        len(get_batch_ids(warehouse)) == 1
        and get_batch_ids(warehouse) != initial_batch_ids
    )
    assert (
        dashboards.get_consistent_gold_snapshots(warehouse)[tables.CHURN_ANALYSIS]
        .rows()
        .count()
        == 2
    )


def test_interrupted_refresh_restarts_when_input_changes(warehouse, tmp_path):
    with stopping_before_commit(tables.SESSIONS.silver):
        refresh.full_refresh(warehouse, deliver(tmp_path / "raw"))
    result = refresh.full_refresh(
        warehouse, deliver(tmp_path / "raw", [session(minutes_after_noon(5))])
    )
    assert counts(result.report) == ROW_COUNTS | {
        "bronze_5g_network": 4,
        "silver_network_performance": 4,
    }
    assert collect_sorted_values(
        warehouse.table(tables.SESSIONS.silver).history(), "operation"
    ) == ["WRITE"]


def test_multiline_feed_keeps_other_feeds_splittable(warehouse, tmp_path):
    warehouse = warehouse.in_new_session()
    warehouse.spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    raw_folder = Folder(
        warehouse.spark,
        deliver(
            tmp_path / "raw", [session(minutes_after_noon(5), location="two\nlines")]
        ),
    )
    sessions, customers = (
        refresh.land_feed(
            warehouse, raw_folder, pipeline, "0badcafe", multiline=["network_sessions"]
        )
        for pipeline in (tables.SESSIONS, tables.CUSTOMERS)
    )
    assert collect_sorted_values(sessions.rows(), "location") == [
        *["Northgate"] * 3,
        "two\nlines",
    ]
    assert customers.rows_written == 4 and len(list_data_files(customers)) > 1


def test_dashboards_are_overwritten_and_daily_latency_prunes_partitions(
    warehouse, tmp_path
):
    refresh.full_refresh(
        warehouse,
        deliver(
            tmp_path,
            [session(minutes_after_noon(2), network_type="4G", latency_ms=99.0)],
        ),
    )
    for as_of, recent_hours in ((date(2025, 6, 26), 3), (date(2025, 6, 27), 2)):
        published_counts = dict(
            collect_sorted_values(
                dashboards.refresh(warehouse, as_of), "data_set", "row_count"
            )
        )
        assert (
            len(published_counts) == 21
            and published_counts["dash_net_latency_series"] == recent_hours
        )
        assert (
            warehouse.spark.table(
                f"{warehouse.database}.dash_net_latency_series"
            ).count()
            == recent_hours
        )

    kpi_snapshot = warehouse.table(tables.NETWORK_KPIS.gold).snapshot()
    pruned_snapshot = kpi_snapshot.restrict("event_date", ["2025-05-28"]).restrict(
        "network_type", ["5G"]
    )
    for file in list_data_files(kpi_snapshot) - list_data_files(pruned_snapshot):
        file.write_text("Corrupted on purpose: reading this would fail.")
    latency_df = dashboards.get_daily_latency(warehouse, date(2025, 5, 28), "5G")
    assert collect_rows(latency_df) == [
        {"location": "Northgate", "avg_latency_ms": 20.0}
    ]
    assert (
        collect_rows(dashboards.get_daily_latency(warehouse, date(2020, 1, 1), "5G"))
        == []
    )


def test_repeated_queries_use_cache_until_service_closes(warehouse):
    layers.clean(
        warehouse,
        tables.SESSIONS,
        frame(warehouse.spark, NETWORK_SESSIONS, [session()]),
    )
    layers.aggregate(warehouse, tables.NETWORK_KPIS)
    with GoldService(warehouse, [tables.NETWORK_KPIS.gold]) as service:
        uncached_rows = collect_rows(service.sql(LATENCY_BY_LOCATION))
        service.keep_in_memory()
        for _ in range(2):
            assert "InMemoryRelation" in get_physical_plan(
                service.sql(LATENCY_BY_LOCATION)
            )
            assert collect_rows(service.sql(LATENCY_BY_LOCATION)) == uncached_rows

        layers.clean(
            warehouse,
            tables.SESSIONS,
            frame(warehouse.spark, NETWORK_SESSIONS, [session(latency_ms=7.0)]),
        )
        layers.aggregate(warehouse, tables.NETWORK_KPIS)
        assert collect_sorted_values(
            service.sql(LATENCY_BY_LOCATION), "avg_latency_ms"
        ) == [7.0]
        assert "InMemoryRelation" in get_physical_plan(service.sql(LATENCY_BY_LOCATION))
    assert "InMemoryRelation" not in get_physical_plan(service.sql(LATENCY_BY_LOCATION))


def test_quality_log_supports_schema_evolution_and_flags_regressions(
    warehouse, monkeypatch
):
    monkeypatch.setattr(quality, "APPENDS_PER_COMPACTION", 3)

    def run_positive_check(min_id):
        return checks.run_checks(
            warehouse.spark.range(min_id, min_id + 300),
            "numbers",
            [checks.positive("id")],
        )

    quality.log_results(warehouse, run_positive_check(1))
    quality.log_results(
        warehouse, run_positive_check(-9).withColumn("owner", F.lit("radio team"))
    )
    quality.log_results(warehouse, run_positive_check(0))
    trend_df = compute_check_trend(warehouse.read(quality.QUALITY_LOG))
    assert collect_sorted_values(
        trend_df, "run_no", "status", "rate_change", "worsened", "owner"
    ) == [
        (1, "PASS", None, None, None),
        (2, "FAIL", -3.33, True, "radio team"),
        (3, "WARN", 3.0, False, None),
    ]
    assert (
        warehouse.spark.sql(
            f"SHOW PARTITIONS {warehouse.sql_name(quality.QUALITY_LOG)}"
        ).count()
        == 1
    )


def test_quality_gate_logs_results_before_raising(warehouse, tmp_path):
    refresh.full_refresh(
        warehouse, deliver(tmp_path, more_subscribers=[subscriber("")])
    )
    with pytest.raises(
        quality.GateClosedError, match=r"bronze_customer_churn: not_null\(customer_id\)"
    ):
        quality.run_quality_gate(warehouse, "bronze")
    assert warehouse.read(quality.QUALITY_LOG).count() == 22
