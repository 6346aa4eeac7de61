"""Tests for the CSV to bronze, silver and gold pipeline, using small hand-verifiable datasets."""

from __future__ import annotations

import logging
import math
import re

import pytest

from cellmart.jobs import layers, tables
from cellmart.plans import audit, gold, silver
from cellmart.sources import csv_files, feeds
from cellmart.sources.feeds import NETWORK_SESSIONS, SIGNAL_READINGS, SUBSCRIBERS
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.support.odd import generate_edge_case_exports
from tests.support.rows import (
    to_arrow_table,
    frame,
    minutes_after_noon,
    reading,
    session,
    subscriber,
    write_csv,
)


class TestBronze:
    @pytest.mark.parametrize(
        "lane", tables.FEED_PIPELINES, ids=lambda pipeline: pipeline.cleaning.name
    )
    def test_csv_round_trip_preserves_values(self, warehouse, tmp_path, lane):
        feed = lane.cleaning.feed
        source_rows = to_arrow_table(
            feed, generate_edge_case_exports()[feed.name]
        ).to_pylist()
        snapshot = layers.land(
            warehouse, lane, write_csv(tmp_path / "feed.csv", feed, source_rows)
        )
        expected = [
            {name: None if value == "" else value for name, value in row.items()}
            for row in source_rows
        ]
        assert snapshot.rows_written == len(source_rows)
        assert_same_rows(collect_rows(snapshot.rows().select(feed.columns)), expected)

    def test_reload_overwrites_table_with_new_lineage(self, warehouse, tmp_path):
        for name in ("a b", "c+d"):
            write_csv(
                tmp_path / "feed" / f"{name}.csv", SUBSCRIBERS, [subscriber(name)]
            )
        batch_ids = set()
        for _ in range(2):
            layers.land(warehouse, tables.CUSTOMERS, str(tmp_path / "feed"))
            bronze_df = warehouse.spark.table(
                f"{warehouse.database}.bronze_customer_churn"
            )
            lineage_df = bronze_df.withColumn("file", csv_files.file_name()).filter(
                "_ingestion_timestamp IS NOT NULL"
            )
            assert collect_sorted_values(
                lineage_df, "customer_id", "file", "_layer"
            ) == [
                ("a b", "a b.csv", "bronze"),
                ("c+d", "c+d.csv", "bronze"),
            ]
            batch_ids.update(collect_sorted_values(bronze_df, "_batch_id"))
        assert len(batch_ids) == 2 and all(
            re.fullmatch("[0-9a-f]{8}", batch_id) for batch_id in batch_ids
        )

    def test_multiline_option_reads_quoted_line_breaks(self, spark, tmp_path):
        path = write_csv(tmp_path / "feed.csv", SUBSCRIBERS, [subscriber("two\nlines")])
        raw_df = csv_files.read_export(spark, path, SUBSCRIBERS, multiline=True)
        assert collect_sorted_values(raw_df, "customer_id") == ["two\nlines"]

    def test_malformed_rows_are_kept_and_flagged(self, warehouse, tmp_path):
        # Synthetic test data with intentionally malformed rows.
        lines = [
            "",
            "Any header at all",
            't,"good, quoted",1,2,-80,4,5,6,5G,7,8,9',
            "t, empty cells ,,,NaN,,,,,,,",
            "",
            't,decimal comma,1,2,"-80,5",4,5,6,5G,7,8,9',
            "t,unit,1,2,-87 dBm,4,5,6,5G,7,8,9",
            "t,short,1,2,-81",
            "t,long,1,2,-82,4,5,6,5G,7,8,9,10",
            "t,trailing comma,1,2,-8.3e1,4,5,6,5G,7,8,9,",
            "Timestamp,header again,Lat,Lon,Strength,Quality,Speed,Latency,Type,A,B,C",
        ]
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "damaged.csv").write_text("\n".join(lines))
        (tmp_path / "in" / "header_only.csv").write_text("Timestamp,Locality\n")
        bronze_df = layers.ingest_readings_permissive(
            warehouse, str(tmp_path / "in")
        ).rows()
        assert collect_sorted_values(
            bronze_df, "locality", "signal_strength_dbm", "latency_ms", "malformed"
        ) == [
            (" empty cells ", pytest.approx(math.nan, nan_ok=True), None, False),
            ("decimal comma", None, 6.0, True),
            ("good, quoted", -80.0, 6.0, False),
            ("header again", None, None, True),
            ("long", -82.0, 6.0, True),
            ("short", -81.0, None, True),
            ("trailing comma", -83.0, 6.0, True),
            ("unit", None, 6.0, True),
        ]


class TestSilver:
    def test_signal_strength_must_be_non_null_and_in_range(self, spark):
        strengths = [-75.0, -150.0, -30.0, -100.0, -140.0, -40.0, None, math.nan]
        raw_df = frame(
            spark,
            SIGNAL_READINGS,
            [reading(signal_strength_dbm=value) for value in strengths],
        )
        assert collect_sorted_values(
            silver.SIGNAL.clean(raw_df), "signal_strength_dbm"
        ) == [-140.0, -100.0, -75.0, -40.0]

    def test_latency_must_be_finite_and_positive(self, spark):
        latencies = [10.0, 0.0, -5.0, 50.0, None, math.nan, math.inf]
        raw_df = frame(
            spark,
            NETWORK_SESSIONS,
            [
                session(minutes_after_noon(n), latency_ms=ms)
                for n, ms in enumerate(latencies)
            ],
        )
        assert collect_sorted_values(silver.SESSIONS.clean(raw_df), "latency_ms") == [
            10.0,
            50.0,
        ]

    def test_deduplication_keeps_smallest_valid_row_per_key_intact(self, spark):
        raw_rows = [
            session(download_mbps=1.0, latency_ms=0.0, carrier="invalid"),
            session(download_mbps=2.0, upload_mbps=9.0, carrier="least"),
            session(download_mbps=3.0, upload_mbps=1.0, carrier="faster"),
            session(device_model=None, download_mbps=5.0, carrier="no device"),
            session(device_model="", download_mbps=6.0, carrier="empty device"),
            session(
                timestamp_raw="2025-05-28 13:00:00.5",
                download_mbps=8.0,
                carrier="shorter text",
            ),
            session(
                timestamp_raw="2025-05-28 13:00:00.500",
                download_mbps=7.0,
                carrier="same moment",
            ),
        ]
        silver_df = silver.SESSIONS.clean(frame(spark, NETWORK_SESSIONS, raw_rows * 2))
        deduplicated_rows = collect_sorted_values(silver_df, "carrier", "upload_mbps")
        assert deduplicated_rows == [
            ("least", 9.0),
            ("no device", 20.0),
            ("shorter text", 20.0),
        ]

    def test_customers_are_deduplicated_by_trimmed_id(self, spark):
        raw_rows = [
            subscriber("A", churn="No"),
            subscriber(" A ", churn="Yes"),
            subscriber(None),
            subscriber(""),
        ]
        silver_df = silver.CUSTOMERS.clean(
            frame(spark, SUBSCRIBERS, [*raw_rows, subscriber("B", monthly_charges=0.0)])
        )
        assert collect_sorted_values(
            silver_df, "customer_id", "gender", "churn", "clv"
        ) == [("A", "female", True, 600.0)]

    def test_funnel_and_quarantine_account_for_all_rejected_rows(self, spark):
        overrides = [
            {"locality": ""},
            {"signal_strength_dbm": 0.0},
            {"latency_ms": 0.0},
            {"throughput_mbps": -1.0},
        ]
        overrides += [{"throughput_mbps": None}, {}, {}, {"latitude": 99.0}]
        raw_df = frame(
            spark, SIGNAL_READINGS, [reading(**override) for override in overrides]
        )
        funnel = collect_rows(
            audit.compute_stage_funnel(raw_df, silver.SIGNAL).select(
                "stage", "passed", "failed", "total"
            )
        )
        assert [tuple(row.values()) for row in funnel] == [
            ("nulls", 7, 1, 8),
            ("signal_range", 6, 1, 8),
            ("latency", 5, 1, 8),
            ("throughput", 3, 1, 8),
            ("duplicates", 1, 2, 3),
        ]
        assert collect_sorted_values(
            audit.get_rejected_rows(raw_df, silver.SIGNAL),
            "reason",
            "locality",
            "latitude",
        ) == [
            ("duplicate", "Northgate", 40.5),
            ("duplicate", "Northgate", 99.0),
            ("missing", "", 40.5),
            ("missing", "Northgate", 40.5),
            *[("out_of_range", "Northgate", 40.5)] * 3,
        ]

    def test_job_preserves_bronze_lineage_and_logs_metrics(
        self, warehouse, tmp_path, caplog
    ):
        raw_rows = [
            subscriber("A", churn="Yes"),
            subscriber("B"),
            subscriber("B"),
            subscriber(None),
        ]
        bronze_df = layers.land(
            warehouse,
            tables.CUSTOMERS,
            write_csv(tmp_path / "feed.csv", SUBSCRIBERS, raw_rows),
        ).rows()
        with caplog.at_level(logging.INFO, "cellmart"):
            silver_df = layers.clean(warehouse, tables.CUSTOMERS).rows()

        lineage_columns = ("_batch_id", "_ingestion_timestamp")
        assert set(collect_sorted_values(silver_df, *lineage_columns)) == set(
            collect_sorted_values(bronze_df, *lineage_columns)
        )
        assert silver_df.filter("_silver_timestamp > _ingestion_timestamp").count() == 2
        for message in (
            "2 rows stored",
            "stage nulls: 3 passed, 1 failed",
            "duplicates: 2 passed, 1 failed",
            "50.00%",
        ):
            assert message in caplog.text
        assert collect_sorted_values(
            layers.quarantine_rejected_rows(warehouse, tables.CUSTOMERS).rows(),
            "reason",
        ) == ["duplicate", "missing"]

    def test_nps_score_is_retained_only_for_scored_sessions(self, spark):
        raw_df = frame(
            spark,
            feeds.SESSION_INCREMENTS,
            [session(nps_score=9.0), session(nps_score=3.0)],
        )
        assert "nps_score" not in silver.SESSIONS.clean(raw_df).columns
        assert collect_sorted_values(
            silver.SCORED_SESSIONS.clean(raw_df), "nps_score"
        ) == [3.0]


def test_hourly_kpis_match_hand_calculated_values(spark):
    raw_rows = [
        session(
            minutes_after_noon(0),
            download_mbps=100.0,
            latency_ms=10.0,
            dropped_connection="True",
            data_usage_mb=None,
        ),
        session(
            minutes_after_noon(59),
            download_mbps=100.01,
            latency_ms=30.0,
            dropped_connection="?",
            device_model=None,
        ),
    ]
    (kpis,) = collect_rows(
        gold.network_kpis(
            silver.SESSIONS.clean(frame(spark, NETWORK_SESSIONS, raw_rows))
        )
    )
    expected = dict(
        event_date="2025-05-28",
        event_hour=12,
        avg_download_mbps=100.01,
        stddev_download_mbps=0.01,
        p50_latency_ms=10.0,
        p95_latency_ms=30.0,
        dropped_connection_rate_pct=50.0,
        avg_data_usage_mb=100.0,
        avg_network_quality_index=30.4,
        unique_devices=1,
        network_health_score=-50.42,
    )
    assert {name: kpis[name] for name in expected} == expected
