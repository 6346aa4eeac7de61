"""End-to-end CLI tests that invoke commands as a scheduler would."""

from __future__ import annotations

import io
from datetime import date

import pytest

from cellmart import cli
from cellmart.jobs import star, tables
from cellmart.sources import feeds
from cellmart.streaming import hops
from tests.support.compare import collect_sorted_values
from tests.support.deliveries import deliver
from tests.support.rows import (
    event,
    home,
    minutes_after_noon,
    reading,
    session,
    subscriber,
    update,
    write_csv,
    write_parquet,
)


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args, expected_exit_code=0):
        warehouse_args = ["--root", warehouse.root, "--database", warehouse.database]
        assert (
            cli.main([*map(str, args), *warehouse_args], warehouse.spark)
            == expected_exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_quality_gate_failure_exits_nonzero_and_reports_failed_check(
    run, warehouse, tmp_path, caplog
):
    assert "blocked" in run(
        "full-refresh",
        "--raw",
        deliver(tmp_path, [session(latency_ms=None)]),
        expected_exit_code=1,
    )
    assert "bronze_5g_network: not_null(latency_ms)" in caplog.text
    assert (
        cli.main(
            ["check", "--layer", "bronze", "--database", warehouse.database],
            warehouse.spark,
        )
        == 1
    )
    assert "not_null(latency_ms)" in run(
        "check", "--layer", "bronze", "--no-fail-on-critical"
    )


def test_full_refresh_prints_summary_kpis(run, tmp_path):
    output = run(
        "full-refresh", "--raw", deliver(tmp_path), "--gold-folder", tmp_path / "served"
    )
    assert output.count("written") == 10 and "overall_churn_rate_pct" in output
    assert (tmp_path / "served" / "gold_network_kpis").is_dir()


def test_missing_table_or_database_is_reported(run, spark, caplog):
    run("clean", expected_exit_code=2)
    assert "has not been written" in caplog.text
    assert cli.main(["check", "--database", "nowhere"], spark) == 2
    assert "no database nowhere" in caplog.text


def test_daily_batch_jobs_end_to_end(run, warehouse, tmp_path, monkeypatch):
    run("land", "--raw", deliver(tmp_path, [session()]))
    for step in ("clean", "quarantine", "check", "aggregate"):
        run(step)
    assert "duplicate" in run("show", "rejected_network_sessions")

    late_sessions = [session(minutes_after_noon(30), upload_mbps=0.0, nps_score=9.0)]
    run(
        "merge-sessions",
        "--csv",
        write_csv(tmp_path / "late.csv", feeds.SESSION_INCREMENTS, late_sessions),
    )
    scored_sessions = [session(minutes_after_noon(40), nps_score=8.0)]
    run(
        "append-scored",
        "--csv",
        write_csv(tmp_path / "scored.csv", feeds.SESSION_INCREMENTS, scored_sessions),
    )
    assert collect_sorted_values(
        warehouse.read(tables.NETWORK_KPIS.gold), "total_sessions"
    ) == [1, 4]
    run("check", expected_exit_code=1)
    assert "positive(upload_mbps)" in run("quality-trend")

    exports = {
        feeds.SUBSCRIBER_UPDATES: [update(1, "A", monthly_charges=12.34)],
        feeds.SUBSCRIBER_SNAPSHOTS: [
            subscriber("A", snapshot_date=date(2025, month, 28)) for month in (3, 4)
        ],
        feeds.SUBSCRIBER_HOMES: [home(1, "A", date(2025, 1, 1), "Northgate")],
        feeds.CELL_SITES: [],
        feeds.DEVICE_CATALOG: [],
    }
    for feed, rows in exports.items():
        write_parquet(tmp_path / f"{feed.name}.parquet", feed, rows)
    assert "MERGE" in run("merge-customers", "--exports", tmp_path)
    assert "12.34" in run("look-up", "A", "nobody")
    assert "12.34" not in run("show", "silver_customer", "--version", 0)
    run("land-homes", "--exports", tmp_path)
    assert "One row per data session" in run("load-star", "--exports", tmp_path)
    run("merge-star", "--csv", tmp_path / "late.csv", "--exports", tmp_path)
    assert warehouse.read(star.FACT_NETWORK_PERFORMANCE.spec).count() == 5
    run(
        "report",
        *cli.REPORTS,
        "--year",
        2025,
        "--percent",
        50,
        "--cutoff",
        "2025-05-28T12:30",
    )
    expected_counts = {
        "star_daily_latency": 2,
        "retention_targets": 2,
        "drop_risk_model": 2,
        "kpi_monthly_churn": 1,
    }
    assert {
        name: warehouse.read(cli.TABLES[name]).count() for name in expected_counts
    } == expected_counts
    assert "gold_churn_analysis" in run("count-rows")

    run("load-unified")
    assert "files_after" in run("compact-silver")
    run("optimize")
    run("compact", "dq_log")
    run("list-expired", "dq_log", "--out", tmp_path / "expired")
    assert "COMPACT" in run("history", "dq_log")
    assert "network_health_score" in run("analyze", "gold_network_kpis")
    assert "kpi_network_summary" in run("refresh-dashboards", "--as-of", "2025-05-28")
    assert "5 sessions" in run(
        "sql", "SELECT total_sessions || ' sessions' FROM kpi_network_summary"
    )
    assert "A hash of the model" in run("sql", "DESCRIBE EXTENDED dim_device")

    query = "SELECT sum(total_sessions) || ' sessions' FROM gold_network_kpis"
    monkeypatch.setattr(
        "sys.stdin", io.StringIO(f"no SQL at all\n\nEXPLAIN {query}\n{query}\n")
    )
    output = run("serve")
    assert "InMemoryRelation" in output and "5 sessions" in output


def test_every_stream_can_be_drained(run, warehouse, tmp_path):
    events = [event(n, dropped_connection=True) for n in range(5)]
    write_parquet(tmp_path / "events" / "1.parquet", feeds.NETWORK_EVENTS, events)
    assert "silver" in run("stream-hops", "--inbox", tmp_path / "events", "--drain")
    run("stream-preview", "--inbox", tmp_path / "events", "--drain")
    for job in cli.EVENT_STREAMS:
        run("stream-events", job, "--inbox", tmp_path / "events", "--drain")
    assert "Northgate" in run("show", "stream_drop_alerts")

    write_csv(tmp_path / "files" / "1.csv", feeds.SIGNAL_READINGS, [reading()])
    run("stream-csv", "--inbox", tmp_path / "files", "--drain")
    assert collect_sorted_values(
        hops.summarize_ingested_files(warehouse), "file_name"
    ) == ["1.csv"]

    run("land", "--raw", deliver(tmp_path))
    run("clean")
    write_parquet(
        tmp_path / "changes" / "1.parquet",
        feeds.SUBSCRIBER_UPDATES,
        [update(1, "newcomer")],
    )
    run("stream-accounts", "--inbox", tmp_path / "changes", "--drain")
    assert "newcomer" in run("sql", "SELECT customer_id FROM silver_customer")
