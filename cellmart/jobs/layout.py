"""Table maintenance: compaction, clustering, statistics and file retention.

Spark lists the files and sums their sizes; only one row per folder is collected to plan a rewrite.
"""

from __future__ import annotations

import itertools
import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from cellmart.functions import alias_columns
from cellmart.jobs import tables
from cellmart.operators import layout, profile
from cellmart.operators.joins import join_null_safe, union_all
from cellmart.operators.ranking import with_running_total
from cellmart.session import copy_session, materialize, run_concurrently
from cellmart.sources import catalog
from cellmart.sources.feeds import LONG, STRING, TIMESTAMP, build_schema
from cellmart.sources.folders import escape_glob
from cellmart.sources.table import (
    CLUSTER,
    COMPACT,
    WRITE_ID_COLUMN,
    Snapshot,
    Table,
    TableSpec,
)
from cellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Compaction minimizes the file count. Serving tables use smaller files, since data skipping works per file.
COMPACT_FILE_BYTES = 1024**3
SERVED_FILE_BYTES = 128 * 1024**2

# A large table is rewritten in several commits of about this many files each.
FILES_PER_REWRITE = 5_000

RETENTION = timedelta(hours=168)
RETIRED_FILES = TableSpec("retired_files", "upkeep")

_FILE_LISTING_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)
_CLUSTERED_METADATA_KEY = "clustered"
_COMPACTION_PASSES = 4


@dataclass(frozen=True)
class _FolderStats:
    """File count and total size in bytes of one folder in a snapshot."""

    folder: str
    files: int
    size: int


def list_data_files(snapshot: Snapshot) -> DataFrame:
    """List the path, length and partition values of a snapshot's data files without opening them."""
    partition_fields = [
        snapshot.file_schema[name] for name in (WRITE_ID_COLUMN, *snapshot.partition_by)
    ]
    return snapshot.scan(
        "binaryFile", StructType([*_FILE_LISTING_SCHEMA, *partition_fields])
    ).drop("content")


def _get_folder_stats_by_partition(
    snapshot: Snapshot,
) -> dict[tuple, list[_FolderStats]]:
    folders = {
        tuple(snapshot.partition_of(folder).values()): folder
        for folder in snapshot.folders
    }
    sizes_df = (
        list_data_files(snapshot)
        .groupBy(WRITE_ID_COLUMN, *snapshot.partition_by)
        .agg(F.count("*"), F.sum("length"))
    )
    stats_by_partition = defaultdict(list)
    for *values, file_count, size_bytes in sizes_df.collect():
        folder = folders[
            tuple(None if value is None else str(value) for value in values)
        ]
        stats_by_partition[tuple(values[1:])].append(
            _FolderStats(folder, file_count, size_bytes)
        )
    return stats_by_partition


def _target_file_count(folders: Iterable[_FolderStats], target_bytes: int) -> int:
    return layout.target_file_count(
        sum(folder.size for folder in folders), target_bytes
    )


@dataclass(frozen=True)
class _RewriteGroup:
    """The folders replaced by one commit, the bytes per partition, and whether each partition needs multiple files."""

    folders: list[str]
    sizes: dict[tuple, int]
    oversized: bool


def _plan_rewrites(
    stats_by_partition: Mapping[tuple, list[_FolderStats]], target_bytes: int
) -> Iterator[_RewriteGroup]:
    """Batch whole partitions into bounded rewrite groups, so shuffle size does not grow with table history.

    Partitions that need multiple files are rewritten separately from those that fit in one.
    """
    file_counts = {
        partition: _target_file_count(folders, target_bytes)
        for partition, folders in stats_by_partition.items()
    }
    groups = defaultdict(dict)
    for (partition, file_count), running_total in zip(
        file_counts.items(), itertools.accumulate(file_counts.values()), strict=True
    ):
        size_bytes = sum(folder.size for folder in stats_by_partition[partition])
        groups[(running_total - 1) // FILES_PER_REWRITE, file_count > 1][
            partition
        ] = size_bytes
    for (_, oversized), sizes in groups.items():
        yield _RewriteGroup(
            [
                folder.folder
                for partition in sizes
                for folder in stats_by_partition[partition]
            ],
            sizes,
            oversized,
        )


def _find_compaction_candidates(
    snapshot: Snapshot, target_bytes: int
) -> dict[tuple, list[_FolderStats]]:
    """Return the folders in each partition that can be compacted into fewer files."""
    candidates = {}
    for partition, folders in _get_folder_stats_by_partition(snapshot).items():
        if _target_file_count(folders, target_bytes) > 1:
            folders = [
                folder
                for folder in folders
                if folder.size < folder.files * target_bytes / 2
            ]
        if sum(folder.files for folder in folders) > _target_file_count(
            folders, target_bytes
        ):
            candidates[partition] = folders
    return candidates


def compact(table: Table, target_bytes: int = COMPACT_FILE_BYTES) -> Snapshot:
    """Compact small files within each partition, skipping folders whose files are already well sized.

    A partition smaller than the target becomes a single file. Compaction is idempotent.
    """
    snapshot = table.snapshot()
    for _ in range(_COMPACTION_PASSES):
        rewrites = list(
            _plan_rewrites(
                _find_compaction_candidates(snapshot, target_bytes), target_bytes
            )
        )
        for rewrite in rewrites:
            snapshot = _compact_files(snapshot, rewrite, target_bytes)
        # Compacted data compresses better, so a multi-file partition may now fit in fewer files.
        if not any(rewrite.oversized for rewrite in rewrites):
            break
    return snapshot


def _compact_files(
    snapshot: Snapshot, rewrite: _RewriteGroup, target_bytes: int
) -> Snapshot:
    table = snapshot.table
    input_snapshot = snapshot.only(rewrite.folders)
    if max(rewrite.sizes.values()) > layout.TASK_BYTES:
        # Each large file gets its own task. With this setting a task sorts only once it reaches a second partition.
        # That sort would break the ordering of a clustered write, so the setting is isolated in a separate session.
        session = copy_session(table.spark)
        session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
        input_snapshot = replace(
            input_snapshot, table=Table(session, table.folder.path, table.spec)
        )
    df = layout.repartition_by_file_size(
        input_snapshot.rows(), snapshot.partition_by, rewrite.sizes, target_bytes
    )
    return table.write(df, COMPACT, instead_of=rewrite.folders, arranged=True)


def cluster(table: Table, target_bytes: int = SERVED_FILE_BYTES) -> Snapshot:
    """Z-order a table by its clustering columns to enable data skipping on any of them.

    Partitions already clustered with the same settings and unchanged since are skipped, even after an interrupted run.
    """
    snapshot = table.snapshot()
    settings = _cluster_settings(table.spec, target_bytes)
    last_clustering = snapshot.notes.get(_CLUSTERED_METADATA_KEY, {})
    clustered_versions = set(
        last_clustering["writes"] if last_clustering.get("settings") == settings else ()
    )
    clustered_versions &= set(map(_parse_write_version, snapshot.folders))

    unclustered_partitions = {
        partition: folders
        for partition, folders in _get_folder_stats_by_partition(snapshot).items()
        if any(
            _parse_write_version(folder.folder) not in clustered_versions
            for folder in folders
        )
    }
    for rewrite in _plan_rewrites(unclustered_partitions, target_bytes):
        df = snapshot.only(rewrite.folders).rows()
        df = layout.cluster_by_z_order(
            df,
            snapshot.partition_by,
            table.spec.cluster_by,
            rewrite.sizes,
            target_bytes,
        )
        clustered_versions.add(snapshot.version + 1)
        metadata = {
            _CLUSTERED_METADATA_KEY: {
                "settings": settings,
                "writes": sorted(clustered_versions),
            }
        }
        snapshot = table.write(
            df, CLUSTER, instead_of=rewrite.folders, arranged=True, notes=metadata
        )
    return snapshot


def publish_clustered(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    reference: Snapshot,
    target_bytes: int = SERVED_FILE_BYTES,
    notes: Mapping[str, Any] | None = None,
    counts: Mapping[str, Column] | None = None,
    preview: DataFrame | None = None,
) -> Snapshot:
    """Overwrite a table with Z-ordered rows and mark it as clustered, so :func:`cluster` skips it.

    Output files are planned from ``reference``, a snapshot of similar size that has the clustering columns.
    Its size is split across partitions by their row counts in ``rows``, or in a cheaper ``preview`` if given.
    """
    total_bytes = list_data_files(reference).agg(F.sum("length")).first()[0] or 0
    sizes = {}
    if total_bytes > min(target_bytes, layout.TASK_BYTES):
        partition_counts = (
            (rows if preview is None else preview)
            .groupBy(*spec.partition_by)
            .count()
            .collect()
        )
        bytes_per_row = total_bytes / max(
            1, sum(count for *_, count in partition_counts)
        )
        sizes = {
            tuple(values): count * bytes_per_row for *values, count in partition_counts
        }
    rows = layout.cluster_by_z_order(
        rows, spec.partition_by, spec.cluster_by, sizes, target_bytes, reference.rows()
    )
    cluster_metadata = {
        "settings": _cluster_settings(spec, target_bytes),
        "writes": [len(warehouse.table(spec).versions())],
    }
    notes = {**(notes or {}), _CLUSTERED_METADATA_KEY: cluster_metadata}
    return warehouse.publish(spec, rows, arranged=True, notes=notes, counts=counts)


def _cluster_settings(spec: TableSpec, target_bytes: int) -> dict[str, Any]:
    return {"by": list(spec.cluster_by), "target_bytes": target_bytes}


def _parse_write_version(folder: str) -> int:
    return int(folder.removeprefix(f"{WRITE_ID_COLUMN}=").partition("-")[0])


def optimize(
    warehouse: Warehouse, spec: TableSpec, target_bytes: int = SERVED_FILE_BYTES
) -> Snapshot:
    """Cluster a table, which also compacts it, or only compact it if it has no clustering columns."""
    rewrite = cluster if spec.cluster_by else compact
    return warehouse.register(rewrite(warehouse.table(spec), target_bytes))


def _read_with_file_name(snapshot: Snapshot) -> DataFrame:
    return snapshot.rows().withColumn("file", F.input_file_name())


def compare_file_counts(
    before: Snapshot, after: Snapshot, **measures: Column
) -> DataFrame:
    """Return each partition's file count in both snapshots, with ``measures`` aggregated over ``after``."""
    partition_columns = after.partition_by
    file_count = F.count_distinct("file")
    before_df = (
        _read_with_file_name(before)
        .groupBy(*partition_columns)
        .agg(*alias_columns(files_before=file_count))
    )
    after_df = (
        _read_with_file_name(after)
        .groupBy(*partition_columns)
        .agg(*alias_columns(**measures, files_after=file_count))
    )
    return join_null_safe(after_df, before_df, partition_columns).select(
        *partition_columns, *measures, "files_before", "files_after"
    )


def compact_silver(
    warehouse: Warehouse,
    target_bytes: int = COMPACT_FILE_BYTES,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Compact the silver sessions and readings, and report file counts and control totals per partition.

    Files of either table that have been unreferenced for ``retention`` are then listed in ``retired_files``.
    """
    specs = (tables.SESSIONS.silver, tables.SIGNAL.silver)

    def compact_and_report(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        before = table.snapshot()
        after = warehouse.register(compact(table, target_bytes))
        report_df = compare_file_counts(
            before, after, row_count=F.count("*"), latency_sum_ms=F.sum("latency_ms")
        )
        report_df = report_df.withColumnRenamed("network_type_clean", "network_type")
        return report_df.select(F.lit(spec.name).alias("table_name"), "*")

    reports = run_concurrently(warehouse.spark, compact_and_report, specs)
    expired_by_table = {
        spec.name: find_expired_files(warehouse.table(spec), retention)
        for spec in specs
    }
    expired_df = union_all(
        files_df.withColumn("table_name", F.lit(name))
        for name, files_df in expired_by_table.items()
    )
    warehouse.publish(RETIRED_FILES, expired_df)
    return union_all(reports)


def build_data_skipping_report(snapshots: Iterable[Snapshot]) -> DataFrame:
    """For each value of each clustering column, count its rows and the files whose min/max range contains it.

    A sweep line avoids comparing every value with every file: over the sorted values, each file's minimum
    increments a running total and its maximum decrements it.
    """
    group_keys = ("table_name", "column_name")
    counts_df = materialize(
        union_all(map(_count_values_per_file, snapshots)), "file-contents"
    )
    non_null_df = counts_df.dropna(subset="column_value")
    values_df = non_null_df.groupBy(*group_keys, "column_value").agg(
        *alias_columns(row_count=F.sum("row_count"), step=F.lit(0))
    )
    bounds = F.array(
        F.struct(*alias_columns(column_value=F.min("column_value"), step=F.lit(1))),
        F.struct(*alias_columns(column_value=F.max("column_value"), step=F.lit(-1))),
    )
    bounds_df = (
        non_null_df.groupBy(*group_keys, "file")
        .agg(bounds.alias("ends"))
        .select(*group_keys, F.inline("ends"))
    )
    sort_keys = [*group_keys, "column_value", F.desc("step")]
    running_total_df = with_running_total(
        union_all([values_df, bounds_df]), sort_keys, "step", "files_to_read"
    )
    file_totals_df = counts_df.groupBy("table_name").agg(
        F.count_distinct("file").alias("files_total")
    )
    report_df = running_total_df.filter(F.col("step") == 0).join(
        file_totals_df, "table_name"
    )
    return report_df.select(
        *group_keys, "column_value", "row_count", "files_total", "files_to_read"
    )


def _count_values_per_file(snapshot: Snapshot) -> DataFrame:
    spec = snapshot.table.spec
    values_df = _read_with_file_name(snapshot).unpivot(
        "file", list(spec.cluster_by), "column_name", "column_value"
    )
    counts_df = values_df.groupBy(values_df.columns).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.withColumn("table_name", F.lit(spec.name))


def describe_detail(snapshot: Snapshot) -> DataFrame:
    """Return a single row with a snapshot's partition columns, file count and size."""
    return list_data_files(snapshot).agg(
        *alias_columns(
            table_name=F.lit(snapshot.table.spec.name),
            version=F.lit(snapshot.version),
            partition_by=F.lit(", ".join(snapshot.partition_by)),
            file_count=F.count("*"),
            size_bytes=F.coalesce(F.sum("length"), F.lit(0)),
        )
    )


def get_statistics_table(table: Table) -> Table:
    """Return the column statistics table, stored in a subfolder of ``table``."""
    spec = TableSpec(f"{table.spec.name}_statistics", table.spec.layer)
    return Table(table.spark, f"{table.folder.path}/statistics", spec)


def analyze(warehouse: Warehouse, spec: TableSpec) -> Snapshot:
    """Compute and store a table's column statistics, excluding metadata columns.

    The commit metadata records the profiled version, its file count and its size. The table's catalog
    statistics are also updated for Spark's optimizer.
    """
    table = warehouse.table(spec)
    snapshot = warehouse.register(table.snapshot())
    catalog.compute_statistics(warehouse.spark, warehouse.sql_name(spec))
    detail = describe_detail(snapshot).first()
    log.info("%s: %d files, %d bytes", spec.name, detail.file_count, detail.size_bytes)
    df = snapshot.rows().select(
        [name for name in snapshot.schema.fieldNames() if not name.startswith("_")]
    )
    statistics = get_statistics_table(table).replace(
        profile.compute_column_statistics(df), notes=detail.asDict()
    )
    return warehouse.register(statistics)


def find_expired_files(
    table: Table, retention: timedelta = RETENTION, now: datetime | None = None
) -> DataFrame:
    """List data files older than ``retention`` and unreferenced by any version current within that period.

    This includes orphan files from interrupted jobs. The library never deletes stored data itself; pass
    this list to the process that manages the storage.
    """
    cutoff = (now or datetime.now(UTC)) - retention
    referenced_folders = set()
    for snapshot in map(table.snapshot, reversed(table.versions())):
        referenced_folders.update(snapshot.folders)
        if datetime.fromisoformat(snapshot.committed_at) <= cutoff:
            break
    table.folder.make("data")
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    expired_df = reader.load(escape_glob(table.data_path)).filter(
        F.col("modificationTime") < F.lit(cutoff)
    )
    if referenced_folders:
        referenced_df = reader.load(
            [
                escape_glob(f"{table.data_path}/{folder}")
                for folder in sorted(referenced_folders)
            ]
        )
        expired_df = expired_df.join(referenced_df.select("path"), "path", "left_anti")
    return expired_df.select(
        *alias_columns(path="path", size_bytes="length", modified_at="modificationTime")
    )
