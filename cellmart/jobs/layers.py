"""Build individual bronze, silver and gold tables: overwrite, register and report metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.jobs import layout, tables
from cellmart.jobs.tables import FeedPipeline, Mart
from cellmart.operators.checks import FAIL
from cellmart.operators.joins import union_all
from cellmart.plans import audit, bronze, gold, silver
from cellmart.session import scratch_space
from cellmart.sources import csv_files, feeds
from cellmart.sources.table import Snapshot, TableSpec
from cellmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Lineage metadata stored with a table: its ingestion batch and the source table version it was built from.
BATCH_ID_METADATA_KEY = "batch_id"
SOURCE_VERSION_METADATA_KEY = "source_version"

AUDITED_READINGS = TableSpec("bronze_signal_lines", "bronze")


def build_lineage_metadata(source: Snapshot) -> dict[str, Any]:
    """Build the commit metadata that links a derived table to its source batch and version."""
    return {
        BATCH_ID_METADATA_KEY: source.notes.get(BATCH_ID_METADATA_KEY),
        SOURCE_VERSION_METADATA_KEY: source.version,
    }


def land(
    warehouse: Warehouse,
    lane: FeedPipeline,
    csv_path: str,
    batch_id: str | None = None,
    multiline: bool = False,
) -> Snapshot:
    """Overwrite a feed's bronze table with all raw rows from its CSV files, plus lineage columns."""
    batch_id = batch_id or bronze.new_batch_id()
    raw_df = csv_files.read_export(
        warehouse.spark, csv_path, lane.cleaning.feed, multiline
    )
    return warehouse.publish(
        lane.bronze,
        bronze.with_lineage(raw_df, batch_id),
        notes={BATCH_ID_METADATA_KEY: batch_id},
    )


def ingest_readings_permissive(warehouse: Warehouse, csv_folder: str) -> Snapshot:
    """Ingest drive-test files that may be corrupt, keeping every line and flagging the malformed ones."""
    lines_df = csv_files.read_with_malformed_flag(
        warehouse.spark, csv_folder, feeds.SIGNAL_READINGS
    )
    return warehouse.publish(
        AUDITED_READINGS, bronze.with_lineage(lines_df, bronze.new_batch_id())
    )


def clean(
    warehouse: Warehouse, lane: FeedPipeline, bronze_df: DataFrame | None = None
) -> Snapshot:
    """Build a silver table from ``bronze_df`` (default: the bronze table) and log pass/fail counts per stage.

    The stored bronze table gives an output size estimate, so reading from it allows clustering on write.
    """
    source, metadata = None, {}
    if bronze_df is None:
        source = warehouse.table(lane.bronze).snapshot()
        bronze_df = source.rows()
        metadata = build_lineage_metadata(source)
    silver_df = silver.with_silver_timestamp(lane.cleaning.clean(bronze_df))
    counts = {"churned": F.count_if("churn")} if lane is tables.CUSTOMERS else {}
    if source and lane.silver.cluster_by:
        snapshot = layout.publish_clustered(
            warehouse,
            lane.silver,
            silver_df,
            source,
            notes=metadata,
            counts=counts,
            preview=lane.cleaning.preview(bronze_df),
        )
    else:
        snapshot = warehouse.publish(
            lane.silver, silver_df, notes=metadata, counts=counts
        )

    for stage in audit.compute_stage_funnel(
        bronze_df, lane.cleaning, survivors=snapshot.rows_written
    ).collect():
        level = logging.WARNING if stage.status == FAIL else logging.INFO
        log.log(
            level,
            "%s, stage %s: %d passed, %d failed",
            lane.silver.name,
            stage.stage,
            stage.passed,
            stage.failed,
        )
    if counts and snapshot.rows_written:
        log.info(
            "overall churn rate: %.2f%%",
            100 * snapshot.counts["churned"] / snapshot.rows_written,
        )
    return snapshot


def quarantine_of(lane: FeedPipeline) -> TableSpec:
    """Return the spec of the quarantine table for a feed's rejected rows."""
    return TableSpec(
        f"rejected_{lane.cleaning.feed.name}", "quarantine", partition_by=("reason",)
    )


def quarantine_rejected_rows(
    warehouse: Warehouse, lane: FeedPipeline, bronze_df: DataFrame | None = None
) -> Snapshot:
    """Quarantine rejected rows in full, with the rejection reason, so they can be fixed upstream."""
    bronze_df = warehouse.read(lane.bronze) if bronze_df is None else bronze_df
    with scratch_space(warehouse.spark):
        return warehouse.publish(
            quarantine_of(lane),
            audit.get_rejected_rows(bronze_df, lane.cleaning),
            arranged=True,
        )


def aggregate(
    warehouse: Warehouse, mart: Mart, silver_df: DataFrame | None = None
) -> Snapshot:
    """Build a gold table from ``silver_df`` (default: the silver table)."""
    metadata = {}
    if silver_df is None:
        source = warehouse.table(mart.lane.silver).snapshot()
        silver_df = source.rows()
        metadata = build_lineage_metadata(source)
    return warehouse.publish(
        mart.gold, gold.with_gold_timestamp(mart.aggregate(silver_df)), notes=metadata
    )


def get_headline_kpis(warehouse: Warehouse) -> DataFrame:
    """Return the all-time network and churn KPIs from the gold tables."""
    return gold.compute_headline_kpis(
        warehouse.read(tables.NETWORK_KPIS.gold),
        warehouse.read(tables.CHURN_ANALYSIS.gold),
    )


def count_table_rows(
    warehouse: Warehouse, specs: Iterable[TableSpec] = tables.ALL_TABLES
) -> DataFrame:
    """Return the actual row count of each table, computed in a single job."""
    return union_all(
        warehouse.read(spec).agg(
            *alias_columns(
                table_name=F.lit(spec.name),
                layer=F.lit(spec.layer),
                row_count=F.count("*"),
            )
        )
        for spec in specs
    )
