"""Read a directory of Parquet exports and derive silver and gold DataFrames from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.jobs.tables import FeedPipeline, Mart
from cellmart.plans import bronze, silver
from cellmart.session import materialize, run_concurrently
from cellmart.sources import feeds
from cellmart.sources.feeds import Feed
from cellmart.sources.warehouse import Warehouse

# Default as-of date for report lookback windows.
REPORT_DATE = date(2025, 5, 28)


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop lineage and other metadata columns, whose names start with an underscore."""
    return df.select([name for name in df.columns if not name.startswith("_")])


class Exports:
    """Lazy DataFrames over ``<folder>/<feed>.parquet``. No data is read until an action runs.

    Queries that scan a feed's silver data more than once should pass its cleaning spec as ``reused``.
    That data is then materialized once in the shared directory.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reused: silver.Cleaning | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._kept: dict[silver.Cleaning, DataFrame] = {}
        if reused:
            self.keep(reused)

    def keep(self, *cleaning_specs: silver.Cleaning) -> None:
        """Eagerly materialize the given feeds' silver data in the shared directory for subsequent reads."""
        materialized_dfs = run_concurrently(
            self.spark,
            lambda spec: materialize(self.cleaned(spec), spec.name),
            cleaning_specs,
        )
        self._kept.update(zip(cleaning_specs, materialized_dfs, strict=True))

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw Parquet export."""
        return feed.read_parquet(self.spark, self.folder)

    def landed(self, pipeline: FeedPipeline) -> DataFrame:
        """Return a pipeline's bronze data: the raw feed with lineage columns."""
        return bronze.with_lineage(
            self.raw(pipeline.cleaning.feed), bronze.new_batch_id()
        )

    def cleaned(self, spec: silver.Cleaning) -> DataFrame:
        """Return a feed's silver data, using the materialized copy if available."""
        return (
            self._kept[spec] if spec in self._kept else spec.clean(self.raw(spec.feed))
        )

    def aggregated(self, mart: Mart) -> DataFrame:
        """Return a mart's gold data. Spark prunes any measures the final result does not use."""
        return mart.aggregate(self.cleaned(mart.lane.cleaning))

    def warehouse_with_silver(self, pipeline: FeedPipeline) -> Warehouse:
        """Create a scratch warehouse containing the pipeline's silver table."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.table(pipeline.silver).replace(
            silver.with_silver_timestamp(self.cleaned(pipeline.cleaning))
        )
        return warehouse

    @property
    def sessions(self) -> DataFrame:
        """Silver sessions."""
        return self.cleaned(silver.SESSIONS)

    def sessions_from(self, start_date: date) -> DataFrame:
        """Return silver sessions on or after ``start_date``, pushing the filter down to the scan.

        Filtering before parsing is safe: valid timestamps start with their date, and duplicates share that date.
        """
        raw_sessions = self.raw(silver.SESSIONS.feed)
        return silver.SESSIONS.clean(
            raw_sessions.filter(F.col("timestamp_raw") >= start_date.isoformat())
        )

    @property
    def readings(self) -> DataFrame:
        """Silver signal readings."""
        return self.cleaned(silver.SIGNAL)

    @property
    def customers(self) -> DataFrame:
        """Silver customers."""
        return self.cleaned(silver.CUSTOMERS)

    @property
    def customer_months(self) -> DataFrame:
        """Cleaned month-end billing snapshots."""
        return self.cleaned(silver.CUSTOMER_MONTHS)

    @property
    def homes(self) -> DataFrame:
        """Subscriber service addresses."""
        return self.raw(feeds.SUBSCRIBER_HOMES)

    @property
    def cell_sites(self) -> DataFrame:
        """Cell site inventory."""
        return self.raw(feeds.CELL_SITES)

    @property
    def device_catalog(self) -> DataFrame:
        """Catalog of known device models."""
        return self.raw(feeds.DEVICE_CATALOG)
