"""Data quality gates: run a layer's checks, log every result, and raise if any check fails."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.jobs import layout
from cellmart.jobs.tables import FEED_PIPELINES, FeedPipeline
from cellmart.operators.checks import FAIL
from cellmart.operators.joins import union_all
from cellmart.plans import quality
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse

QUALITY_LOG = TableSpec("dq_log", "quality", takes_appends=True)

# Compact the log once it has this many folders, which also merges its catalog partitions.
APPENDS_PER_COMPACTION = 20

CHECKS_BY_LAYER = {"bronze": quality.check_bronze, "silver": quality.check_silver}


class GateClosedError(RuntimeError):
    """At least one quality check failed. All results have been logged."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"the quality gate is closed by: {'; '.join(failed)}")
        self.failed = list(failed)


def _get_layer_table(layer: str, pipeline: FeedPipeline) -> TableSpec:
    return {"bronze": pipeline.bronze, "silver": pipeline.silver}[layer]


def check_layer(
    layer: str, read_feed: Callable[[FeedPipeline], DataFrame]
) -> DataFrame:
    """Return the results of all 'bronze' or 'silver' checks, using ``read_feed`` to get each pipeline's data."""
    return union_all(
        CHECKS_BY_LAYER[layer](
            _get_layer_table(layer, pipeline).name, read_feed(pipeline)
        )
        for pipeline in FEED_PIPELINES
    )


def log_results(warehouse: Warehouse, results_df: DataFrame) -> DataFrame:
    """Append results to the quality log with a single run timestamp, and return the appended rows.

    New columns are added to the log's schema and read as null for earlier runs.
    """
    run_df = results_df.withColumn(
        quality.RUN_TIMESTAMP_COLUMN, F.current_timestamp()
    ).hint("rebalance")
    snapshot = warehouse.table(QUALITY_LOG).append(run_df)
    warehouse.register(
        snapshot
        if len(snapshot.writes) < APPENDS_PER_COMPACTION
        else layout.compact(snapshot.table)
    )
    return snapshot.added().rows()


def failed_checks(results_df: DataFrame) -> list[str]:
    """Return the failed checks as sorted 'table: check' strings."""
    failures_df = results_df.filter(F.col("status") == FAIL).select(
        "table_name", "check_name"
    )
    return sorted(f"{table}: {check}" for table, check in failures_df.collect())


def run_quality_gate(
    warehouse: Warehouse, layer: str, fail_on_critical: bool = True
) -> DataFrame:
    """Run and log a layer's checks. With ``fail_on_critical``, raise :class:`GateClosedError` on any FAIL."""
    results_df = log_results(
        warehouse,
        check_layer(
            layer, lambda pipeline: warehouse.read(_get_layer_table(layer, pipeline))
        ),
    )
    if fail_on_critical and (failed := failed_checks(results_df)):
        raise GateClosedError(failed)
    return results_df
