"""Full refresh of all ten tables: ingest, validate bronze, clean, validate silver, aggregate and optimize."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.jobs import layers, layout, quality, tables
from cellmart.jobs.tables import FeedPipeline, Mart
from cellmart.plans.bronze import new_batch_id
from cellmart.session import run_concurrently, create_small_dataframe
from cellmart.sources.folders import Folder, escape_glob
from cellmart.sources.table import Snapshot, TableSpec
from cellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """A ``report`` of each table's status ('written' or 'blocked'), and any failed quality checks."""

    report: DataFrame
    failed_checks: list[str]


class _RunCheckpoint:
    """Records each completed refresh step in ``<root>/runs`` so that an interrupted run can resume."""

    def __init__(self, warehouse: Warehouse, delivery: dict[str, Any], resume: bool):
        self._runs = Folder(warehouse.spark, f"{warehouse.root}/runs")
        previous_runs = self._runs.children()
        self._name = previous_runs[-1] if previous_runs else f"{0:09d}"
        start_record = self.result_of("start")
        if not (
            resume
            and start_record
            and start_record["delivery"] == delivery
            and not self.result_of("finish")
        ):
            self._name = f"{int(self._name) + 1:09d}"
            start_record = self.once(
                "start", lambda: {"delivery": delivery, "batch_id": new_batch_id()}
            )
        self.batch_id: str = start_record["batch_id"]

    def result_of(self, step: str) -> Any:
        """Return a step's checkpointed result, or None if it has not completed."""
        checkpoint_path = f"{self._name}/{step}.json"
        return (
            self._runs.read_json(checkpoint_path)
            if self._runs.exists(checkpoint_path)
            else None
        )

    def once(self, step: str, run_step: Callable[[], Any]) -> Any:
        """Run and checkpoint a step unless it has already completed, and return its result."""
        result = self.result_of(step)
        if result is None:
            result = run_step()
            self._runs.create_json(f"{self._name}/{step}.json", result)
        return result


def resolve_feed_path(raw: Folder, lane: FeedPipeline) -> str:
    """Return a feed's input path: the file ``<feed>.csv`` if it exists, otherwise the folder ``<feed>``."""
    name = lane.cleaning.feed.name
    return (
        f"{raw.path}/{name}.csv" if raw.exists(f"{name}.csv") else f"{raw.path}/{name}"
    )


def _fingerprint_raw_files(spark: SparkSession, raw: Folder) -> dict[str, Any]:
    """Fingerprint the input files by path, size and modification time, without opening them."""
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(resolve_feed_path(raw, lane)) for lane in tables.FEED_PIPELINES]
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return (
        files_df.agg(
            *alias_columns(files=F.count("*"), size=F.sum("length"), digest=digest)
        )
        .first()
        .asDict()
    )


def land_feed(
    warehouse: Warehouse,
    raw: Folder,
    lane: FeedPipeline,
    batch_id: str,
    multiline: Collection[str],
) -> Snapshot:
    """Ingest one feed into bronze. ``multiline`` names the feeds whose quoted values may contain line breaks."""
    return layers.land(
        warehouse,
        lane,
        resolve_feed_path(raw, lane),
        batch_id,
        lane.cleaning.feed.name in multiline,
    )


def full_refresh(
    warehouse: Warehouse,
    raw_folder: str,
    resume: bool = True,
    multiline: Collection[str] = (),
) -> RefreshResult:
    """Rebuild all tables from the three CSV feeds in ``raw_folder``, under one batch ID.

    A failed quality gate blocks all downstream stages, leaving their tables unchanged. If the last
    refresh was interrupted and the input files have not changed, it resumes from its incomplete
    steps, unless ``resume`` is False.
    """
    spark = warehouse.spark
    raw = Folder(warehouse.spark, raw_folder)
    checkpoint = _RunCheckpoint(
        warehouse,
        _fingerprint_raw_files(spark, raw) | {"multiline": sorted(multiline)},
        resume,
    )

    def build_bronze(lane: FeedPipeline) -> None:
        checkpoint.once(
            lane.bronze.name,
            lambda: land_feed(
                warehouse, raw, lane, checkpoint.batch_id, multiline
            ).rows_written,
        )

    def build_silver(lane: FeedPipeline) -> None:
        checkpoint.once(
            lane.silver.name, lambda: layers.clean(warehouse, lane).rows_written
        )

    def build_gold(mart: Mart) -> None:
        checkpoint.once(
            mart.gold.name, lambda: layers.aggregate(warehouse, mart).rows_written
        )

    def optimize(spec: TableSpec) -> None:
        checkpoint.once(
            f"optimize_{spec.name}", lambda: layout.optimize(warehouse, spec).version
        )

    def get_failed_checks(layer: str) -> list[str]:
        return checkpoint.once(
            f"{layer}_gate",
            lambda: quality.failed_checks(
                quality.run_quality_gate(warehouse, layer, fail_on_critical=False)
            ),
        )

    # Re-register completed tables, since the catalog may have been lost with the interrupted process.
    for spec in tables.ALL_TABLES:
        if checkpoint.result_of(spec.name) is not None:
            warehouse.register(warehouse.table(spec).snapshot())

    run_concurrently(spark, build_bronze, tables.FEED_PIPELINES)
    failed = get_failed_checks("bronze")
    if not failed:
        run_concurrently(spark, build_silver, tables.FEED_PIPELINES)
        failed = get_failed_checks("silver")
    if not failed:
        run_concurrently(spark, build_gold, tables.MARTS)
        run_concurrently(spark, optimize, tables.SERVING_TABLES)
    checkpoint.once("finish", lambda: {"failed_checks": failed})
    log.info(
        "refresh %s %s",
        checkpoint.batch_id,
        f"was blocked by {'; '.join(failed)}" if failed else "is complete",
    )

    row_counts = {spec: checkpoint.result_of(spec.name) for spec in tables.ALL_TABLES}
    rows = [
        (spec.name, spec.layer, "blocked" if count is None else "written", count)
        for spec, count in row_counts.items()
    ]
    report_df = create_small_dataframe(
        spark, rows, "table_name string, layer string, status string, row_count bigint"
    )
    return RefreshResult(report_df, failed)
