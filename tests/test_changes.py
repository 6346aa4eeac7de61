"""Tests for merging incremental deliveries and account updates into existing tables."""

from __future__ import annotations

import re

import pytest

from cellmart.jobs import customers, incremental, layers, layout, tables
from cellmart.plans import gold
from cellmart.queries.exports import drop_metadata_columns
from cellmart.sources.feeds import (
    NETWORK_SESSIONS,
    SESSION_INCREMENTS,
    SUBSCRIBER_UPDATES,
    SUBSCRIBERS,
)
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_sorted_values,
)
from tests.support.files import list_data_files, local, stopping_before_commit
from tests.support.rows import frame, minutes_after_noon, session, subscriber, update

MINUTES_PER_DAY = 24 * 60
SESSIONS = tables.SESSIONS.silver
KPIS = tables.NETWORK_KPIS.gold
CUSTOMERS = tables.CUSTOMERS.silver


class TestSessions:
    @pytest.fixture(autouse=True)
    def stored_sessions(self, warehouse):
        raw_rows = [
            session(minutes_after_noon(-MINUTES_PER_DAY)),
            session(device_model=None, network_type="3G"),
            session(minutes_after_noon(1)),
        ]
        layers.clean(
            warehouse,
            tables.SESSIONS,
            frame(warehouse.spark, NETWORK_SESSIONS, raw_rows),
        )

    @pytest.fixture
    def delivery(self, spark):
        corrected_row = session(
            device_model=None, network_type="4G", carrier=None, nps_score=1.0
        )
        invalid_row = session(minutes_after_noon(1), latency_ms=-1.0)
        new_row = session(minutes_after_noon(MINUTES_PER_DAY), nps_score=11.0)
        return frame(
            spark, SESSION_INCREMENTS, [corrected_row, invalid_row, new_row, new_row]
        )

    @staticmethod
    def first_day(warehouse, spec):
        return list_data_files(
            warehouse.table(spec).snapshot().restrict("event_date", ["2025-05-27"])
        )

    def test_merge_is_idempotent_and_preserves_unaffected_partitions(
        self, warehouse, delivery
    ):
        original_files = self.first_day(warehouse, SESSIONS)
        with stopping_before_commit(SESSIONS):
            incremental.merge_sessions(warehouse, delivery)
        assert warehouse.read(SESSIONS).count() == 3

        for _ in range(2):
            incremental.merge_sessions(warehouse, delivery)
            catalog_df = warehouse.spark.table(f"{warehouse.database}.{SESSIONS.name}")
            assert collect_sorted_values(
                catalog_df, "event_date", "network_type", "carrier", "latency_ms"
            ) == [
                ("2025-05-27", "5G", "Aircall", 20.0),
                ("2025-05-28", "4G", None, 20.0),
                ("2025-05-28", "5G", "Aircall", 20.0),
                ("2025-05-29", "5G", "Aircall", 20.0),
            ]
        assert original_files and self.first_day(warehouse, SESSIONS) == original_files

    def test_gold_refresh_catches_up_and_recomputes_only_changed_partitions(
        self, warehouse, delivery
    ):
        layers.aggregate(warehouse, tables.NETWORK_KPIS)
        original_files = self.first_day(warehouse, KPIS)
        incremental.merge_sessions(warehouse, delivery)
        with stopping_before_commit(KPIS):
            incremental.refresh_network_kpis(warehouse)
        incremental.merge_sessions(
            warehouse,
            frame(
                warehouse.spark,
                NETWORK_SESSIONS,
                [session(minutes_after_noon(2 * MINUTES_PER_DAY))],
            ),
        )
        layout.optimize(warehouse, SESSIONS)

        snapshot = incremental.refresh_network_kpis(warehouse)
        expected_df = gold.network_kpis(warehouse.read(SESSIONS))
        assert_same_rows(
            collect_rows(drop_metadata_columns(snapshot.rows())),
            collect_rows(expected_df),
        )
        assert "3G" not in collect_sorted_values(snapshot.rows(), "network_type")
        assert original_files and self.first_day(warehouse, KPIS) == original_files
        assert incremental.refresh_network_kpis(warehouse).version == snapshot.version

    def test_gold_is_rebuilt_after_silver_overwrite(self, warehouse):
        incremental.refresh_network_kpis(warehouse)
        layers.clean(
            warehouse,
            tables.SESSIONS,
            frame(
                warehouse.spark,
                NETWORK_SESSIONS,
                [session(minutes_after_noon(MINUTES_PER_DAY))],
            ),
        )
        assert collect_sorted_values(
            incremental.refresh_network_kpis(warehouse).rows(), "event_date"
        ) == ["2025-05-29"]

    def test_merge_cleans_up_checkpoints_and_keeps_earlier_versions_readable(
        self, warehouse, delivery
    ):
        checkpoint_dir = local(warehouse.spark.conf.get("spark.checkpoint.dir"))
        checkpoints_before = set(checkpoint_dir.glob("*/*"))
        snapshot = incremental.merge_sessions(warehouse, delivery)
        assert set(checkpoint_dir.glob("*/*")) == checkpoints_before
        assert [snapshot.table.read(version).count() for version in (0, 1)] == [3, 4]

    def test_schema_evolution_adds_nps_score_without_rewriting_existing_rows(
        self, warehouse, delivery
    ):
        original_files = list_data_files(warehouse.table(SESSIONS).snapshot())
        for _ in range(2):
            snapshot = incremental.append_scored_sessions(warehouse, delivery)
            assert collect_sorted_values(
                snapshot.rows(), "event_date", "network_type", "nps_score"
            ) == [
                ("2025-05-27", "5G", None),
                ("2025-05-28", "3G", None),
                ("2025-05-28", "5G", None),
                ("2025-05-29", "5G", 11.0),
            ]
        assert original_files < list_data_files(snapshot)
        describe_rows = warehouse.spark.sql(
            f"DESCRIBE {warehouse.database}.{SESSIONS.name}"
        ).collect()
        assert ("nps_score", "double", incremental.NPS_COMMENT) in describe_rows


class TestCustomers:
    UPDATES = (
        update(
            1, "A", batch_no=1, changed_at=minutes_after_noon(10), monthly_charges=11.0
        ),
        update(
            2, "A", batch_no=1, changed_at=minutes_after_noon(10), monthly_charges=12.0
        ),
        update(
            3, "new", batch_no=1, changed_at=minutes_after_noon(0), monthly_charges=13.0
        ),
        update(
            4, "A", batch_no=4, changed_at=minutes_after_noon(-99), monthly_charges=None
        ),
        update(5, None, batch_no=5, changed_at=minutes_after_noon(20)),
        update(
            6, "new", batch_no=6, changed_at=minutes_after_noon(30), monthly_charges=0.0
        ),
        update(
            7, "b", batch_no=6, changed_at=minutes_after_noon(30), monthly_charges=17.0
        ),
    )
    MERGED = (
        ("A", "female", None, 600.0),
        ("B", None, 50.0, 600.0),
        ("b", "unknown", 17.0, None),
        ("new", "unknown", 0.0, None),
    )

    @pytest.fixture(autouse=True)
    def stored_customers(self, warehouse):
        raw_df = frame(
            warehouse.spark,
            SUBSCRIBERS,
            [subscriber("A"), subscriber("B", gender=None)],
        )
        layers.clean(warehouse, tables.CUSTOMERS, raw_df)

    @pytest.fixture
    def updates(self, spark):
        return frame(spark, SUBSCRIBER_UPDATES, self.UPDATES * 2)

    @staticmethod
    def accounts(warehouse):
        return tuple(
            collect_sorted_values(
                warehouse.read(CUSTOMERS),
                "customer_id",
                "gender",
                "monthly_charges",
                "clv",
            )
        )

    def test_merge_timestamps_only_changed_rows_and_is_idempotent(
        self, warehouse, updates
    ):
        before = set(
            collect_sorted_values(
                warehouse.read(CUSTOMERS), "customer_id", "_silver_timestamp"
            )
        )
        merged_df = customers.merge_all(warehouse, updates).rows()
        assert self.accounts(warehouse) == self.MERGED
        assert [
            customer_id
            for customer_id, _ in before
            & set(collect_sorted_values(merged_df, "customer_id", "_silver_timestamp"))
        ] == ["B"]
        rerun_snapshot = customers.merge_all(warehouse, updates)
        assert (
            rerun_snapshot.counts["rows_inserted"],
            rerun_snapshot.counts["rows_updated"],
        ) == (0, 0)
        assert_same_rows(collect_rows(rerun_snapshot.rows()), collect_rows(merged_df))

    def test_commits_one_version_per_batch_and_resumes_after_failure(
        self, warehouse, updates
    ):
        with stopping_before_commit(CUSTOMERS, after=2):
            customers.merge_by_batch(warehouse, updates)
        customers.merge_by_batch(warehouse, updates)

        assert self.accounts(warehouse) == self.MERGED
        assert [
            tuple(row.values()) for row in collect_rows(customers.history(warehouse))
        ] == [
            (0, "WRITE", None, None, 2, 0, 2),
            (1, "MERGE", 1, minutes_after_noon(10), 1, 1, 3),
            (2, "MERGE", 4, minutes_after_noon(10), 0, 1, 3),
            (3, "MERGE", 5, minutes_after_noon(20), 0, 0, 3),
            (4, "MERGE", 6, minutes_after_noon(30), 1, 1, 4),
        ]
        assert [
            customers.as_of(warehouse, minutes_after_noon(minutes)).version
            for minutes in (9, 10, 99)
        ] == [0, 2, 4]
        assert collect_sorted_values(
            warehouse.table(CUSTOMERS).read(1), "monthly_charges"
        ) == [12.0, 13.0, 50.0]

    def test_applies_late_arriving_rows_for_already_merged_batch(
        self, warehouse, updates
    ):
        snapshot = customers.merge_by_batch(warehouse, updates)
        late_rows = [
            update(8, "B", batch_no=1, monthly_charges=18.0),
            update(0, "new", batch_no=4),
        ]
        for _ in range(2):
            rerun_snapshot = customers.merge_by_batch(
                warehouse,
                updates.union(frame(warehouse.spark, SUBSCRIBER_UPDATES, late_rows)),
            )
            assert rerun_snapshot.version == snapshot.version + 1
        assert self.accounts(warehouse) == (
            self.MERGED[0],
            ("B", None, 18.0, 600.0),
            *self.MERGED[2:],
        )

    def test_merge_is_order_independent_and_reads_remain_plain_scans(self, warehouse):
        for update_row in reversed(self.UPDATES):
            customers.merge_all(
                warehouse, frame(warehouse.spark, SUBSCRIBER_UPDATES, [update_row])
            )
        assert self.accounts(warehouse) == self.MERGED
        for df in (
            warehouse.read(CUSTOMERS),
            warehouse.spark.table(warehouse.sql_name(CUSTOMERS)),
        ):
            assert df.count() == 4 and not re.search(
                "Exchange|Window|Join|Aggregate", get_physical_plan(df)
            )

    def test_lookup_pushes_down_short_id_list(self, warehouse, updates):
        customers_df = customers.merge_all(warehouse, updates).rows()
        result_df = customers.lookup_customers(
            customers_df, ["new", "new", "B", " A", "nobody"]
        )
        assert collect_sorted_values(result_df, "customer_id", "monthly_charges") == [
            ("B", 50.0),
            ("new", 0.0),
        ]
        assert "In(customer_id" in get_physical_plan(result_df)
        assert collect_rows(customers.lookup_customers(customers_df, [])) == []
