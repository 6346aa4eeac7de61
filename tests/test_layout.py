"""Tests for compaction, clustering, statistics and file expiration, verified against the data files on disk."""

from __future__ import annotations

import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmart.jobs import layout, tables
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse
from tests.support.compare import collect_rows, collect_sorted_values
from tests.support.files import list_data_files, local, stopping_before_commit
from tests.support.rows import frame, minutes_after_noon, reading, session

PARTITIONED_SPEC = TableSpec(
    "points",
    "test",
    partition_by=("day",),
    cluster_by=("place", "carrier"),
    takes_appends=True,
)
UNPARTITIONED_SPEC = TableSpec(
    "points", "test", cluster_by=("place", "carrier"), takes_appends=True
)


def points(spark, start, end):
    """Generate skewed rows: most on one day, with a few on a second day and a few with a null day."""
    return spark.range(start, end).selectExpr(
        "id",
        "CASE id % 500 WHEN 0 THEN NULL WHEN 1 THEN 'quiet' ELSE 'busy' END AS day",
        "format_string('p%02d', pmod(hash(id), 32)) AS place",
        "format_string('c%02d', pmod(hash(id, 1), 32)) AS carrier",
        "md5(string(id)) AS filler",
    )


def count_files_per_day(snapshot):
    return {
        day: len(list_data_files(snapshot.restrict("day", [day])))
        for day in (None, "quiet", "busy")
    }


def get_file_value_ranges(snapshot, column):
    values_per_file = (
        pq.ParquetFile(file).read([column])[column].to_pylist()
        for file in list_data_files(snapshot)
    )
    return [(min(values), max(values)) for values in values_per_file]


def make_daily_points(spark, num_days):
    """Generate 1,000 rows (about 40 kB) per day for the given number of days."""
    return points(spark, 0, 1_000 * num_days).withColumn(
        "day", (F.col("id") % num_days).cast("string")
    )


def max_rows_per_task(snapshot):
    """Return the largest number of rows written by a single task.

    Counts are grouped by file name, since Spark names each file after the task and job that wrote it.
    """
    rows_per_task = Counter()
    for file in list_data_files(snapshot):
        rows_per_task[file.name] += pq.ParquetFile(file).metadata.num_rows
    return max(rows_per_task.values())


@pytest.fixture
def days(spark, monkeypatch):
    """Limit the task size to just over one day of data and return a day count of three per core."""
    monkeypatch.setattr("cellmart.operators.layout.TASK_BYTES", 60_000, raising=False)
    return 3 * spark.sparkContext.defaultParallelism


@pytest.fixture
def fragmented(warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    for start in range(0, 12_000, 1_000):
        table.append(points(warehouse.spark, start, start + 1_000))
    return table


class TestCompaction:
    def test_compacts_small_partition_to_one_file_idempotently(self, fragmented):
        before = fragmented.snapshot()
        with stopping_before_commit(PARTITIONED_SPEC):
            layout.compact(fragmented)
        assert list_data_files(fragmented.snapshot()) == list_data_files(before)

        after = layout.compact(fragmented)
        assert collect_sorted_values(
            after.rows(), "id", "day", "filler"
        ) == collect_sorted_values(before.rows(), "id", "day", "filler")
        report_df = layout.compare_file_counts(before, after)
        assert collect_sorted_values(report_df, *report_df.columns) == [
            (None, 12, 1),
            ("busy", 12, 1),
            ("quiet", 12, 1),
        ]
        assert layout.compact(fragmented).version == after.version

    def test_splits_large_partition_into_files_near_target_size(self, fragmented):
        after = layout.compact(fragmented, target_bytes=150_000)
        assert count_files_per_day(after) == {None: 1, "quiet": 1, "busy": 4}
        assert all(
            75_000 < file.stat().st_size < 150_000
            for file in list_data_files(after.restrict("day", ["busy"]))
        )
        assert collect_sorted_values(after.rows(), "id") == list(range(12_000))
        assert layout.compact(fragmented, target_bytes=150_000).version == after.version

    def test_compacting_many_partitions_limits_task_size(self, warehouse, days):
        table = warehouse.table(PARTITIONED_SPEC)
        df = make_daily_points(warehouse.spark, days)
        table.append(df.filter(F.col("id") < 500 * days))
        table.append(df.filter(F.col("id") >= 500 * days))
        after = layout.compact(table)
        assert max_rows_per_task(after) <= 2_000 and len(list_data_files(after)) == days
        assert collect_sorted_values(after.rows(), "id") == list(range(1_000 * days))

    def test_large_file_gets_dedicated_task_and_small_partitions_get_one_file_each(
        self, fragmented, days
    ):
        for _ in range(2):
            before = fragmented.append(
                make_daily_points(fragmented.spark, days).filter(
                    F.col("id") < 100 * days
                )
            )
        after = layout.compact(fragmented)
        (large_file,) = list_data_files(after.restrict("day", ["busy"]))
        assert [
            file for file in list_data_files(after) if file.name == large_file.name
        ] == [large_file]
        assert len(list_data_files(after)) == days + 3
        assert (
            after.rows().exceptAll(before.rows()).isEmpty()
            and after.rows().count() == before.rows().count()
        )
        assert layout.compact(fragmented).version == after.version
        assert (
            fragmented.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )


class TestClustering:
    @pytest.mark.parametrize(
        "spec",
        [PARTITIONED_SPEC, UNPARTITIONED_SPEC],
        ids=["partitioned", "unpartitioned"],
    )
    def test_filter_on_either_clustering_column_skips_most_files(self, warehouse, spec):
        warehouse.table(spec).replace(points(warehouse.spark, 0, 30_000))
        clustered = layout.optimize(warehouse, spec, target_bytes=20_000)
        assert collect_sorted_values(clustered.rows(), "id") == list(range(30_000))

        report = collect_rows(layout.build_data_skipping_report([clustered]))
        total_files = len(list_data_files(clustered))
        assert total_files > 40 and {row["files_total"] for row in report} == {
            total_files
        }
        for column in spec.cluster_by:
            value_ranges = get_file_value_ranges(clustered, column)
            files_to_read = {
                row["column_value"]: row["files_to_read"]
                for row in report
                if row["column_name"] == column
            }
            assert files_to_read == {
                value: sum(low <= value <= high for low, high in value_ranges)
                for value in files_to_read
            }
            assert (
                len(files_to_read) == 32
                and statistics.median(files_to_read.values()) < total_files / 3
            )

    def test_hot_key_spans_multiple_files_and_small_partitions_get_one_file_each(
        self, warehouse
    ):
        df = points(warehouse.spark, 0, 20_000)
        is_hot = F.col("id") % 2 == 0
        table = warehouse.table(PARTITIONED_SPEC)
        table.replace(
            df.withColumns(
                {
                    name: F.when(is_hot, "hot").otherwise(df[name])
                    for name in PARTITIONED_SPEC.cluster_by
                }
            )
        )
        clustered = layout.cluster(table, target_bytes=50_000)
        assert max(file.stat().st_size for file in list_data_files(clustered)) < 100_000
        assert (
            count_files_per_day(clustered)[None],
            count_files_per_day(clustered)["quiet"],
        ) == (1, 1)

    def test_batched_rewrite_resumes_after_interruption(self, fragmented, monkeypatch):
        monkeypatch.setattr(layout, "FILES_PER_REWRITE", 1)
        with stopping_before_commit(PARTITIONED_SPEC, after=1):
            layout.cluster(fragmented)
        partial_snapshot = fragmented.snapshot()
        assert collect_sorted_values(partial_snapshot.rows(), "id") == list(
            range(12_000)
        )

        final_snapshot = layout.cluster(fragmented)
        assert final_snapshot.version == partial_snapshot.version + 2
        assert (
            list_data_files(partial_snapshot.added()) < list_data_files(final_snapshot)
            and len(list_data_files(final_snapshot)) == 3
        )
        assert collect_sorted_values(final_snapshot.rows(), "id") == list(range(12_000))

    def test_clustered_write_enables_data_skipping_without_rewrite(self, warehouse):
        source = warehouse.table(TableSpec("landed", "test")).replace(
            points(warehouse.spark, 0, 30_000)
        )
        assert (
            layout.publish_clustered(
                warehouse, PARTITIONED_SPEC, source.only([]).rows(), source.only([])
            ).rows_written
            == 0
        )

        clustered = layout.publish_clustered(
            warehouse, PARTITIONED_SPEC, source.rows(), source, target_bytes=20_000
        )
        assert (
            layout.optimize(warehouse, PARTITIONED_SPEC, target_bytes=20_000).version
            == clustered.version
        )
        assert (
            collect_sorted_values(clustered.rows(), "id") == list(range(30_000))
            and clustered.rows_written == 30_000
        )
        assert max(file.stat().st_size for file in list_data_files(clustered)) < 40_000
        for column in PARTITIONED_SPEC.cluster_by:
            value_ranges, values = get_file_value_ranges(
                clustered, column
            ), collect_sorted_values(source.rows().select(column).distinct(), column)
            files_to_read = (
                sum(low <= value <= high for low, high in value_ranges)
                for value in values
            )
            assert statistics.median(files_to_read) < len(value_ranges) / 3

    @pytest.mark.parametrize("target_bytes", [200_000, layout.SERVED_FILE_BYTES])
    def test_clustered_write_of_many_partitions_limits_task_size(
        self, warehouse, days, target_bytes
    ):
        source = warehouse.table(TableSpec("landed", "test")).replace(
            make_daily_points(warehouse.spark, days)
        )
        clustered = layout.publish_clustered(
            warehouse, PARTITIONED_SPEC, source.rows(), source, target_bytes
        )
        assert (
            max_rows_per_task(clustered) <= 2_000
            and len(list_data_files(clustered)) == days
        )
        assert collect_sorted_values(clustered.rows(), "id") == list(
            range(1_000 * days)
        )

    def test_clustering_many_partitions_limits_task_size(self, warehouse, days):
        table = warehouse.table(PARTITIONED_SPEC)
        table.replace(make_daily_points(warehouse.spark, days))
        clustered = layout.cluster(table)
        assert (
            max_rows_per_task(clustered) <= 2_000
            and len(list_data_files(clustered)) == days
        )
        assert collect_sorted_values(clustered.rows(), "id") == list(
            range(1_000 * days)
        )

    def test_reclusters_only_changed_partitions(self, warehouse):
        table = warehouse.table(PARTITIONED_SPEC)
        table.replace(points(warehouse.spark, 0, 1_000))
        first_snapshot = layout.cluster(table)
        assert layout.cluster(table).version == first_snapshot.version

        table.append(points(warehouse.spark, 1_001, 1_002))
        second_snapshot = layout.cluster(table)
        assert list_data_files(second_snapshot) - list_data_files(
            first_snapshot
        ) == list_data_files(second_snapshot.restrict("day", ["quiet"]))
        assert count_files_per_day(second_snapshot) == {None: 1, "quiet": 1, "busy": 1}


def test_max_partition_bytes_defaults_to_16_mib_unless_configured(spark, tmp_path):
    config_key = "spark.sql.files.maxPartitionBytes"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "1g")
    assert Warehouse(default_session, str(tmp_path)).spark.conf.get(config_key) == str(
        16 * 1024**2
    )
    assert Warehouse(tuned_session, str(tmp_path)).spark.conf.get(config_key) == "1g"


def test_analyze_persists_table_statistics(warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    files = list_data_files(table.replace(points(warehouse.spark, 0, 1_000)))
    layout.analyze(warehouse, PARTITIONED_SPEC)

    stats_snapshot = layout.get_statistics_table(table).snapshot()
    assert (stats_snapshot.notes["file_count"], stats_snapshot.notes["size_bytes"]) == (
        3,
        sum(file.stat().st_size for file in files),
    )
    day_stats_df = stats_snapshot.rows().filter("column_name = 'day'")
    assert collect_sorted_values(
        day_stats_df, "null_count", "distinct_count", "min_text", "max_text"
    ) == [(2, 2, "busy", "quiet")]

    warehouse.register(table.snapshot())
    catalog_stats_df = warehouse.spark.sql(
        f"DESCRIBE EXTENDED {warehouse.sql_name(PARTITIONED_SPEC)}"
    ).filter("col_name = 'Statistics'")
    assert catalog_stats_df.first().data_type.endswith("1000 rows")


def test_only_unreferenced_files_past_retention_expire(warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    replaced_files = list_data_files(table.replace(points(warehouse.spark, 0, 10)))
    with stopping_before_commit(PARTITIONED_SPEC):
        table.append(points(warehouse.spark, 10, 20))
    current_files = list_data_files(table.replace(points(warehouse.spark, 20, 30)))
    all_files = set(local(table.data_path).rglob("*.parquet"))

    def get_files_expired_after(hours):
        expired_df = layout.find_expired_files(
            table, now=datetime.now(UTC) + timedelta(hours=hours)
        )
        return set(map(local, collect_sorted_values(expired_df, "path")))

    assert get_files_expired_after(167) == set()
    assert replaced_files < get_files_expired_after(169) == all_files - current_files
    assert all(file.exists() for file in all_files)


def test_compact_silver_lists_only_expired_files_unused_by_retained_versions(warehouse):
    for pipeline, make_row in ((tables.SESSIONS, session), (tables.SIGNAL, reading)):
        for minute in range(2):
            raw_df = frame(
                warehouse.spark,
                pipeline.cleaning.feed,
                [make_row(minutes_after_noon(minute))],
            )
            warehouse.table(pipeline.silver).append(pipeline.cleaning.clean(raw_df))
    silver_tables = [
        warehouse.table(pipeline.silver)
        for pipeline in (tables.SESSIONS, tables.SIGNAL)
    ]
    small_files = {
        file for table in silver_tables for file in list_data_files(table.snapshot())
    }

    layout.compact_silver(warehouse)
    assert collect_rows(warehouse.read(layout.RETIRED_FILES)) == []
    assert [
        len(collect_rows(table.read(version)))
        for table in silver_tables
        for version in table.versions()
    ] == [1, 2, 2] * 2

    layout.compact_silver(warehouse, retention=timedelta(0))
    assert (
        set(
            map(
                local,
                collect_sorted_values(warehouse.read(layout.RETIRED_FILES), "path"),
            )
        )
        == small_files
    )
    for file in small_files:
        file.write_text("Corrupted on purpose: reading this would fail.")
    assert [len(collect_rows(table.read())) for table in silver_tables] == [2, 2]
