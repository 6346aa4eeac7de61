"""Tests for streaming jobs under restarts, mid-batch failures, late events and duplicates."""

from __future__ import annotations

import itertools
import os
import time

import pytest

from cellmart import streaming
from cellmart.jobs import layers, tables
from cellmart.plans import silver
from cellmart.sources import feeds
from cellmart.sources.feeds import NETWORK_EVENTS, SIGNAL_READINGS, SUBSCRIBER_UPDATES
from cellmart.streaming import (
    TRIGGER_IMMEDIATE,
    TRIGGER_AVAILABLE_NOW,
    accounts,
    alerts,
    hops,
    hourly,
    unified,
    unique,
)
from cellmart.streaming.progress import Progress
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.files import list_data_files, local, stopping_before_commit
from tests.support.rows import (
    event,
    frame,
    minutes_after_noon,
    reading,
    session,
    subscriber,
    update,
    write_csv,
    write_parquet,
)

MINUTES_PER_DAY = 24 * 60


class LandingDirectory:
    """A streaming source directory for a single feed."""

    def __init__(self, warehouse, directory, feed, **options):
        directory.mkdir()
        self._warehouse, self._feed = warehouse, feed
        self._files = (directory / f"{index}.parquet" for index in itertools.count())
        self.stream = feed.watch_parquet(warehouse.spark, str(directory), **options)

    def land(self, *rows):
        write_parquet(path := next(self._files), self._feed, rows)
        return path

    def drain(self, start_query, *rows):
        """Write any given rows, then run a query from its checkpoint until all available input is processed."""
        if rows:
            self.land(*rows)
        start_query(
            self._warehouse, self.stream, every=TRIGGER_AVAILABLE_NOW
        ).awaitTermination()


@pytest.fixture
def inbox(warehouse, tmp_path):
    yield LandingDirectory(warehouse, tmp_path / "inbox", NETWORK_EVENTS)
    for query in warehouse.spark.streams.active:
        query.stop()


def backdate(path, days):
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def remove_last_checkpoint_commit(warehouse, spec):
    """Simulate a crash after a batch is written to the sink but before Spark commits it to the checkpoint."""
    commits_dir = local(warehouse.checkpoint(spec)) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class TestHops:
    def test_bronze_and_silver_resume_without_losing_or_duplicating_rows(
        self, warehouse, inbox
    ):
        def run_pipeline():
            hops.start(
                warehouse, inbox.stream, TRIGGER_AVAILABLE_NOW, TRIGGER_AVAILABLE_NOW
            ).silver.awaitTermination()

        inbox.land(event(1), event(1), event(2, latency_ms=0.0))
        run_pipeline()
        remove_last_checkpoint_commit(warehouse, hops.BRONZE_EVENTS)
        remove_last_checkpoint_commit(warehouse, hops.SILVER_EVENTS)
        inbox.land(event(3, signal_strength_dbm=None, download_mbps=500.0))
        run_pipeline()
        run_pipeline()
        assert collect_sorted_values(
            hops.read(warehouse, hops.BRONZE_EVENTS), "event_id"
        ) == [1, 1, 2, 3]
        silver_df = hops.read(warehouse, hops.SILVER_EVENTS)
        classified_rows = collect_sorted_values(
            silver_df, "event_id", "signal_category", "performance_tier"
        )
        assert classified_rows == [
            (1, "Good", "High"),
            (1, "Good", "High"),
            (3, "Poor", "Ultra"),
        ]

    @pytest.fixture
    def progress(self, warehouse):
        with Progress(warehouse) as listener:
            yield listener

    def test_three_hops_run_concurrently_and_continue_after_monitor_stops(
        self, warehouse, inbox, progress
    ):
        hop_queries = progress.watch(
            hops.start(warehouse, inbox.stream, TRIGGER_IMMEDIATE, TRIGGER_IMMEDIATE)
        )
        hourly_query = hourly.start(
            warehouse,
            hops.read_table_stream(warehouse, hops.SILVER_EVENTS),
            TRIGGER_IMMEDIATE,
        )
        monitor_queries = hops.start_monitor(
            warehouse, inbox.stream, TRIGGER_IMMEDIATE
        ), hops.start_preview(inbox.stream, TRIGGER_IMMEDIATE)

        inbox.land(event(1), event(2, download_mbps=None))
        for monitor_query in monitor_queries:
            monitor_query.processAllAvailable()
            monitor_query.stop()
        inbox.land(event(3))
        for query in (*hop_queries, hourly_query):
            query.processAllAvailable()

        report = collect_sorted_values(
            progress.report(), "hop", "input_rows", "stored_rows", "is_active"
        )
        assert report == [("bronze", 3, 3, True), ("silver", 3, 2, True)]
        assert collect_sorted_values(
            hops.read(warehouse, hops.MONITOR_FEED), "download_mbps"
        ) == [None, 200.0]
        assert collect_sorted_values(hourly.read(warehouse), "total_sessions") == [2]

    def test_progress_counts_batches_beyond_recent_progress_limit(
        self, warehouse, tmp_path
    ):
        warehouse = warehouse.in_new_session()
        warehouse.spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "4")
        one_file_per_batch = LandingDirectory(
            warehouse, tmp_path / "inbox", NETWORK_EVENTS, batch_bytes=1
        )
        for event_id in range(15):
            one_file_per_batch.land(event(event_id))
        with Progress(warehouse) as progress:
            hop_queries = progress.watch(
                hops.start(
                    warehouse,
                    one_file_per_batch.stream,
                    TRIGGER_AVAILABLE_NOW,
                    TRIGGER_AVAILABLE_NOW,
                )
            )
            hop_queries.silver.awaitTermination()
            report = collect_sorted_values(
                progress.report(), "hop", "input_rows", "batches"
            )
        assert report == [("bronze", 15, 15), ("silver", 15, 1)]

    def test_preview_prints_five_untruncated_rows_per_batch(self, spark, inbox):
        java = spark._jvm.java
        long_location = "A place whose name is far longer than a console column"
        output = java.io.ByteArrayOutputStream()
        console = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$")
        inbox.land(*(event(event_id, location=long_location) for event_id in range(8)))
        original_stdout = console.out()
        console.setOutDirect(java.io.PrintStream(output, True))
        try:
            hops.start_preview(inbox.stream, TRIGGER_AVAILABLE_NOW).awaitTermination()
        finally:
            console.setOutDirect(original_stdout)
        assert output.toString().count(long_location) == 5 and all(
            column in output.toString() for column in hops.MONITORED_COLUMNS
        )

    def test_ingests_files_regardless_of_age(self, warehouse, inbox, tmp_path):
        for index, days_old in enumerate([0, 8, 4000]):
            backdate(inbox.land(event(index)), days_old)
            backdate(
                write_csv(
                    tmp_path / "in" / f"{index}.csv", SIGNAL_READINGS, [reading()]
                ),
                days_old,
            )
            inbox.drain(hops.start_bronze)
            hops.start_csv_ingestion(
                warehouse, str(tmp_path / "in"), TRIGGER_AVAILABLE_NOW
            ).awaitTermination()
        assert collect_sorted_values(
            hops.read(warehouse, hops.BRONZE_EVENTS), "event_id"
        ) == [0, 1, 2]
        assert collect_sorted_values(
            hops.summarize_ingested_files(warehouse), "file_name"
        ) == ["0.csv", "1.csv", "2.csv"]

    def test_ingests_each_csv_file_exactly_once(self, warehouse, tmp_path):
        rows_by_file = {
            "a.csv": [
                reading(signal_strength_dbm=-70.0),
                reading(signal_strength_dbm=None),
            ],
            "none.csv": [],
        }
        for file_name, rows in {**rows_by_file, "b.csv": [reading()]}.items():
            write_csv(tmp_path / "in" / file_name, SIGNAL_READINGS, rows)
            hops.start_csv_ingestion(
                warehouse, str(tmp_path / "in"), TRIGGER_AVAILABLE_NOW
            ).awaitTermination()
        summary_df = hops.summarize_ingested_files(warehouse)
        assert collect_sorted_values(summary_df, *summary_df.columns) == [
            ("a.csv", 2, 1, -70.0, -70.0),
            ("b.csv", 1, 1, -85.0, -85.0),
        ]
        ingested_df = hops.read(warehouse, hops.LANDED_READINGS)
        assert (
            ingested_df.filter(
                "ingestion_date = date(_ingestion_timestamp) AND length(_batch_id) = 8"
            ).count()
            == 3
        )


def test_deduplicates_across_restarts_compactions_and_event_time_gaps(
    warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(streaming, "BATCHES_PER_COMPACTION", 2)
    inbox.drain(unique.start, event(1), event(1), event(2, latency_ms=None))
    inbox.drain(
        unique.start, event(3), event(4, minutes_after_noon(400 * MINUTES_PER_DAY))
    )
    assert len(list_data_files(warehouse.table(unique.UNIQUE_EVENTS).snapshot())) == 2
    remove_last_checkpoint_commit(warehouse, unique.UNIQUE_EVENTS)
    inbox.drain(
        unique.start, event(1), event(5, minutes_after_noon(-400 * MINUTES_PER_DAY))
    )
    assert collect_sorted_values(warehouse.read(unique.UNIQUE_EVENTS), "event_id") == [
        1,
        3,
        4,
        5,
    ]


def test_hourly_kpis_include_late_events_and_count_exactly_once_across_failures(
    warehouse, inbox
):
    first_event = event(1, minutes_after_noon(5), download_mbps=1.0, data_usage_mb=None)
    late_event = event(
        3,
        minutes_after_noon(59),
        received_at=minutes_after_noon(9 * MINUTES_PER_DAY),
        download_mbps=1.01,
        dropped_connection=True,
    )
    inbox.drain(
        hourly.start, first_event, event(2, minutes_after_noon(5 * MINUTES_PER_DAY))
    )
    with stopping_before_commit(hourly.HOURLY_KPIS):
        inbox.drain(hourly.start, first_event, late_event)
    inbox.drain(hourly.start)
    remove_last_checkpoint_commit(warehouse, hourly.COUNTED_EVENTS)
    inbox.drain(hourly.start, late_event)

    metric_columns = (
        "total_sessions",
        "dropped_connection_rate_pct",
        "avg_download_mbps",
        "total_data_usage_mb",
    )
    assert collect_sorted_values(
        hourly.read(warehouse), "hour_start", *metric_columns
    ) == [
        (minutes_after_noon(0), 2, 50.0, 1.01, 100.0),
        (minutes_after_noon(5 * MINUTES_PER_DAY), 1, 0.0, 200.0, 100.0),
    ]


@pytest.mark.parametrize(
    ("start", "spec"),
    [(hourly.start, hourly.HOURLY_KPIS), (alerts.start, alerts.DROP_WINDOWS)],
    ids=["hourly", "alerts"],
)
def test_batch_rewrites_only_affected_hour_partitions(warehouse, inbox, start, spec):
    inbox.drain(
        start, event(1, minutes_after_noon(40)), event(2, minutes_after_noon(220))
    )
    before = warehouse.table(spec).snapshot()
    inbox.drain(start, event(3, minutes_after_noon(221)))
    noon_files = list_data_files(before.restrict(spec.partition_by[0], [2025052812]))
    assert (
        noon_files
        and list_data_files(before) & list_data_files(warehouse.table(spec).snapshot())
        == noon_files
    )


class TestAlerts:
    @staticmethod
    def raised(warehouse):
        return collect_sorted_values(
            alerts.read(warehouse), "window_start", "sessions", "dropped_connections"
        )

    def test_alert_fires_immediately_and_clears_when_window_recovers(
        self, warehouse, inbox
    ):
        initial_events = [
            event(n, minutes_after_noon(10), dropped_connection=n == 0)
            for n in range(5)
        ]
        inbox.drain(alerts.start, *initial_events[:4])
        assert self.raised(warehouse) == []
        inbox.drain(alerts.start, *initial_events)
        assert self.raised(warehouse) == [
            (minutes_after_noon(-30), 5, 1),
            (minutes_after_noon(0), 5, 1),
        ]
        inbox.drain(
            alerts.start, *(event(n, minutes_after_noon(30)) for n in range(5, 20))
        )
        assert self.raised(warehouse) == [(minutes_after_noon(-30), 5, 1)]

    @pytest.mark.parametrize(("batch_bytes", "batches"), [(10**9, 1), (1, 6)])
    def test_out_of_order_backlog_needs_no_state_store_at_any_batch_size(
        self, warehouse, tmp_path, batch_bytes, batches
    ):
        backlog = LandingDirectory(
            warehouse, tmp_path / "backlog", NETWORK_EVENTS, batch_bytes=batch_bytes
        )
        backdate(
            backlog.land(event(9, minutes_after_noon(30 * MINUTES_PER_DAY))), days=1
        )
        for event_id in range(5):
            backlog.land(
                event(event_id, dropped_connection=True),
                event(0, dropped_connection=True),
            )
        query = alerts.start(warehouse, backlog.stream, every=TRIGGER_AVAILABLE_NOW)
        query.awaitTermination()
        assert [progress.stateOperators for progress in query.recentProgress] == [
            []
        ] * batches
        assert self.raised(warehouse) == [
            (minutes_after_noon(-30), 5, 5),
            (minutes_after_noon(0), 5, 5),
        ]

    def test_failures_duplicates_and_events_past_allowed_lateness_do_not_change_alerts(
        self, warehouse, inbox
    ):
        dropped_connections = [
            event(
                n,
                minutes_after_noon(0),
                received_at=minutes_after_noon(60),
                dropped_connection=True,
            )
            for n in range(5)
        ]
        with stopping_before_commit(alerts.DROP_ALERTS, after=1):
            inbox.drain(
                alerts.start,
                *dropped_connections,
                event(5, minutes_after_noon(0), received_at=minutes_after_noon(61)),
            )
        inbox.drain(alerts.start, event(6, minutes_after_noon(3 * MINUTES_PER_DAY)))
        inbox.drain(alerts.start, *dropped_connections)
        assert self.raised(warehouse) == [
            (minutes_after_noon(-30), 5, 5),
            (minutes_after_noon(0), 5, 5),
        ]


def test_batch_and_streaming_writes_to_shared_table_are_isolated(warehouse, inbox):
    def load_sessions(*rows):
        unified.load_batch(
            warehouse,
            silver.SESSIONS.clean(frame(warehouse.spark, feeds.NETWORK_SESSIONS, rows)),
        )

    load_sessions(session(minutes_after_noon(-MINUTES_PER_DAY)), session())
    inbox.drain(unified.start, *[event(1, network_type="", latency_ms=50.0)] * 2)
    load_sessions(session(network_type=None))
    remove_last_checkpoint_commit(warehouse, unified.UNIFIED_SESSIONS)
    inbox.drain(unified.start)
    assert [
        tuple(row.values())
        for row in collect_rows(unified.compute_daily_metrics(warehouse))
    ] == [("2025-05-28", None, 1, 2, 0, 40.0, 200.0)]


@pytest.mark.parametrize(
    ("start", "spec"),
    [(hourly.start, hourly.HOURLY_KPIS), (unique.start, unique.UNIQUE_EVENTS)],
    ids=["merging", "appending"],
)
def test_catalog_table_stays_in_sync_with_running_stream(
    warehouse, inbox, monkeypatch, start, spec
):
    monkeypatch.setattr(streaming, "BATCHES_PER_COMPACTION", 4)
    query = start(warehouse, inbox.stream, TRIGGER_IMMEDIATE)
    for index, day in enumerate([0, 0, 1, 1, 0]):
        inbox.land(event(index, minutes_after_noon(day * MINUTES_PER_DAY + index * 60)))
        query.processAllAvailable()
        assert (
            warehouse.spark.table(f"{warehouse.database}.{spec.name}").count()
            == index + 1
        )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    warehouse, inbox, monkeypatch
):
    for event_id in range(2):
        inbox.drain(unified.start, event(event_id))
    monkeypatch.setattr(
        warehouse, "checkpoint", lambda spec: f"{warehouse.root}/new checkpoint"
    )
    with pytest.raises(
        Exception, match="holds batch 1, but its stream's checkpoint is at 0"
    ):
        inbox.drain(unified.start, event(2))


def test_ignores_stale_or_replayed_account_updates(warehouse, tmp_path):
    spec = tables.CUSTOMERS.silver
    updates_dir = LandingDirectory(warehouse, tmp_path / "changes", SUBSCRIBER_UPDATES)
    layers.clean(
        warehouse,
        tables.CUSTOMERS,
        frame(warehouse.spark, feeds.SUBSCRIBERS, [subscriber("A")]),
    )
    updates_dir.drain(accounts.start, update(1, "A", batch_no=2, monthly_charges=22.0))
    expected = collect_sorted_values(
        warehouse.read(spec), "customer_id", "monthly_charges", "_silver_timestamp"
    )

    remove_last_checkpoint_commit(warehouse, spec)
    updates_dir.drain(
        accounts.start,
        update(
            2, "A", batch_no=1, changed_at=minutes_after_noon(9), monthly_charges=11.0
        ),
    )
    assert (
        collect_sorted_values(
            warehouse.read(spec), "customer_id", "monthly_charges", "_silver_timestamp"
        )
        == expected
    )
    assert expected[0][1] == 22.0
