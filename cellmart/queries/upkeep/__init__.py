"""Table maintenance queries that write tables, cluster or profile them, and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellmart.jobs import layout, tables
from cellmart.queries.exports import Exports
from cellmart.session import run_concurrently
from cellmart.sources.table import Snapshot, TableSpec
from cellmart.sources.warehouse import Warehouse


def cluster_tables(
    spark: SparkSession, data_dir: str, target_bytes: int = layout.SERVED_FILE_BYTES
) -> DataFrame:
    """Cluster the four serving tables and report how many files a filter on each value must scan."""
    exports = Exports(spark, data_dir)
    warehouse = exports.warehouse_with_silver(tables.SESSIONS)
    gold_dfs = {
        tables.NETWORK_KPIS.gold: tables.NETWORK_KPIS.aggregate(
            warehouse.read(tables.SESSIONS.silver)
        ),
        tables.SIGNAL_QUALITY.gold: exports.aggregated(tables.SIGNAL_QUALITY),
        tables.CHURN_ANALYSIS.gold: exports.aggregated(tables.CHURN_ANALYSIS),
    }

    def write_and_cluster(spec: TableSpec) -> Snapshot:
        if spec in gold_dfs:
            warehouse.table(spec).replace(gold_dfs[spec])
        return layout.optimize(warehouse, spec, target_bytes)

    return layout.build_data_skipping_report(
        run_concurrently(spark, write_and_cluster, [tables.SESSIONS.silver, *gold_dfs])
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the hourly network KPI table and return the statistics stored for each column."""
    warehouse = Warehouse.scratch(spark)
    mart = tables.NETWORK_KPIS
    warehouse.table(mart.gold).replace(Exports(spark, data_dir).aggregated(mart))
    return layout.analyze(warehouse, mart.gold).rows()
