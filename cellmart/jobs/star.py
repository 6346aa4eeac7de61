"""Load the star schema. Dimensions are written before the facts that reference them."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellmart.functions import any_null, alias_columns
from cellmart.jobs import tables
from cellmart.jobs.incremental import get_partition_values
from cellmart.operators import checks
from cellmart.operators.joins import salted_join, union_all
from cellmart.operators.layout import rebalance_partitions
from cellmart.operators.merge import anti_join, replace_by_key
from cellmart.operators.ranking import with_row_number
from cellmart.plans import bronze, silver, star
from cellmart.session import (
    materialize,
    scratch_space,
    run_concurrently,
    create_small_dataframe,
)
from cellmart.sources import feeds
from cellmart.sources.feeds import (
    DATE,
    BOOLEAN,
    INTEGER,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from cellmart.sources.table import Snapshot, TableSpec
from cellmart.sources.warehouse import Warehouse


class StarIntegrityError(RuntimeError):
    """A stored star table has a null required value, or a foreign key that does not match exactly one row."""


@dataclass(frozen=True, eq=False)
class StarTable:
    """A fact or dimension definition. The key (the first column) and the ``required`` columns are non-nullable."""

    spec: TableSpec
    schema: StructType
    required: tuple[str, ...] = ()
    refers_to: tuple[StarTable, ...] = ()
    comments: Mapping[str, str] = dataclasses.field(default_factory=dict)

    @property
    def key(self) -> str:
        """The name of the surrogate key."""
        return self.schema[0].name

    @property
    def never_null(self) -> list[str]:
        """The non-nullable columns: the surrogate key, foreign keys and required columns."""
        return [
            self.key,
            *(dimension.key for dimension in self.refers_to),
            *self.required,
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns with their types and comments. A null in a non-nullable column fails the load."""

        def conform_column(field: StructField) -> Column:
            column = F.col(field.name).cast(field.dataType)
            if field.name in self.never_null:
                column = F.coalesce(
                    column,
                    F.raise_error(f"{self.spec.name}.{field.name} must not be null"),
                )
            comment = self.comments.get(field.name)
            return column.alias(
                field.name, metadata={"comment": comment} if comment else None
            )

        return df.select(*map(conform_column, self.schema))


_LAST_KEY_METADATA_KEY = "last_key"
_LINEAGE_COLUMNS = {
    bronze.BATCH_ID_COLUMN: STRING,
    bronze.INGESTION_TIMESTAMP_COLUMN: TIMESTAMP,
}

DIM_TIME = StarTable(
    TableSpec("dim_time", "star", comment="One row per UTC hour of the calendar"),
    build_schema(
        time_key=LONG,
        date_actual=DATE,
        year=INTEGER,
        quarter=INTEGER,
        month=INTEGER,
        month_name=STRING,
        week_of_year=INTEGER,
        day_of_month=INTEGER,
        day_of_week=INTEGER,
        day_name=STRING,
        hour=INTEGER,
        is_weekend=BOOLEAN,
        is_peak_hour=BOOLEAN,
        fiscal_quarter=STRING,
    ),
    required=("date_actual", "hour"),
    comments={
        "time_key": "The hour as the number yyyyMMddHH",
        "day_of_week": "From 1 for Sunday to 7",
        "is_peak_hour": "Whether the hour starts between 08:00 and 22:00",
    },
)
DIM_NETWORK_CELL = StarTable(
    TableSpec(
        "dim_network_cell",
        "star",
        comment="Every place, generation, carrier and band in use",
    ),
    build_schema(
        cell_key=LONG,
        location=STRING,
        city=STRING,
        region=STRING,
        country=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        network_type=STRING,
        carrier=STRING,
        band=STRING,
        cell_id=STRING,
    ),
    required=("location",),
    comments={
        "cell_key": "A hash of location, network type, carrier and band",
        "network_type": "The generation, such as 5G, 4G/LTE or 3G",
        "cell_id": "The least matching cell of the inventory, if any",
    },
)
DIM_DEVICE = StarTable(
    TableSpec("dim_device", "star", comment="Every handset model in use"),
    build_schema(
        device_key=LONG,
        device_model=STRING,
        manufacturer=STRING,
        os_type=STRING,
        vonr_capable=BOOLEAN,
        max_band_5g=STRING,
    ),
    required=("device_model",),
    comments={
        "device_key": "A hash of the model",
        "os_type": "The operating system, if the catalog knows the model",
    },
)
DIM_CUSTOMER = StarTable(
    TableSpec(
        "dim_customer",
        "star",
        comment="One row per period in which a customer's services stayed the same",
    ),
    build_schema(
        customer_key=LONG,
        customer_id=STRING,
        gender=STRING,
        senior_citizen=BOOLEAN,
        partner=BOOLEAN,
        dependents=BOOLEAN,
        internet_service=STRING,
        streaming_tv=BOOLEAN,
        streaming_movies=BOOLEAN,
        tech_support=BOOLEAN,
        online_security=BOOLEAN,
        phone_service=BOOLEAN,
        multiple_lines=STRING,
        scd_start_date=DATE,
        scd_end_date=DATE,
        is_current=BOOLEAN,
    ),
    required=("customer_id",),
    comments={
        "customer_key": "The number of this version of the customer",
        "customer_id": "The id in the billing system, shared by all versions",
        "scd_start_date": "The date of the first export that showed this version",
        "scd_end_date": "When this version ended; null for the current one",
    },
)
FACT_NETWORK_PERFORMANCE = StarTable(
    TableSpec(
        "fact_network_performance",
        "star",
        partition_by=("time_key",),
        comment="One row per data session",
    ),
    build_schema(
        perf_id=LONG,
        time_key=LONG,
        cell_key=LONG,
        device_key=LONG,
        event_timestamp=TIMESTAMP,
        download_mbps=DOUBLE,
        upload_mbps=DOUBLE,
        latency_ms=DOUBLE,
        jitter_ms=DOUBLE,
        ping_ms=DOUBLE,
        dropped_connection=BOOLEAN,
        handover_count=INTEGER,
        data_usage_mb=DOUBLE,
        video_quality_score=INTEGER,
        signal_strength_dbm=DOUBLE,
        congestion_level=STRING,
        vonr_enabled=BOOLEAN,
        network_quality_index=DOUBLE,
        performance_tier=STRING,
        **_LINEAGE_COLUMNS,
    ),
    refers_to=(DIM_TIME, DIM_NETWORK_CELL, DIM_DEVICE),
    comments={
        "perf_id": "Unique, and kept when the session is corrected",
        "network_quality_index": "Rises with speed, and falls with latency and jitter",
    },
)
FACT_SIGNAL_METRICS = StarTable(
    TableSpec(
        "fact_signal_metrics",
        "star",
        partition_by=("time_key",),
        comment="One row per drive-test reading",
    ),
    build_schema(
        signal_id=LONG,
        time_key=LONG,
        cell_key=LONG,
        event_timestamp=TIMESTAMP,
        signal_strength_dbm=DOUBLE,
        signal_quality_pct=DOUBLE,
        throughput_mbps=DOUBLE,
        latency_ms=DOUBLE,
        signal_score=DOUBLE,
        signal_category=STRING,
        bb60c_dbm=DOUBLE,
        srsran_dbm=DOUBLE,
        bladerfxa9_dbm=DOUBLE,
        **_LINEAGE_COLUMNS,
    ),
    refers_to=(DIM_TIME, DIM_NETWORK_CELL),
    comments={
        "signal_strength_dbm": "Received power, from -140 to -40",
        "signal_quality_pct": "The quality that the measuring device reported",
        "throughput_mbps": "The data rate during the reading",
        "signal_score": "The strength on a scale from 0 to 100",
        "signal_category": "Excellent, Good, Fair or Poor",
    },
)
FACT_CUSTOMER_USAGE = StarTable(
    TableSpec(
        "fact_customer_usage",
        "star",
        comment="One row per customer and month-end export",
    ),
    build_schema(
        usage_id=LONG,
        time_key=LONG,
        customer_key=LONG,
        monthly_charges=DOUBLE,
        total_charges=DOUBLE,
        tenure_months=INTEGER,
        churn=BOOLEAN,
        churn_risk_score=DOUBLE,
        clv=DOUBLE,
        contract_type=STRING,
        payment_method=STRING,
        paperless_billing=BOOLEAN,
        revenue_segment=STRING,
        tenure_segment=STRING,
        **_LINEAGE_COLUMNS,
    ),
    refers_to=(DIM_TIME, DIM_CUSTOMER),
    comments={
        "churn_risk_score": "From 25 to 100 points",
        "clv": "Lifetime value: monthly charges times months as a customer",
    },
)
DIMENSIONS = (DIM_TIME, DIM_NETWORK_CELL, DIM_DEVICE, DIM_CUSTOMER)
FACTS = (FACT_NETWORK_PERFORMANCE, FACT_SIGNAL_METRICS, FACT_CUSTOMER_USAGE)


class Sources(Protocol):
    """The star schema's inputs: three cleaned datasets and two reference tables."""

    sessions: DataFrame
    readings: DataFrame
    customer_months: DataFrame
    cell_sites: DataFrame
    device_catalog: DataFrame


class StoredSources:
    """The current silver sessions and readings, and the other sources from a directory of Parquet exports."""

    def __init__(self, warehouse: Warehouse, exports_dir: str):
        spark = warehouse.spark
        self.sessions = warehouse.read(tables.SESSIONS.silver)
        self.readings = warehouse.read(tables.SIGNAL.silver)
        snapshots_df = feeds.SUBSCRIBER_SNAPSHOTS.read_parquet(spark, exports_dir)
        self.customer_months = materialize(
            silver.CUSTOMER_MONTHS.clean(snapshots_df), "customer-months"
        )
        self.cell_sites = feeds.CELL_SITES.read_parquet(spark, exports_dir)
        self.device_catalog = feeds.DEVICE_CATALOG.read_parquet(spark, exports_dir)


def _build_table_rows(
    table: StarTable, sources: Sources, warehouse: Warehouse
) -> DataFrame:
    builders = {
        DIM_TIME: lambda: star.dim_time(warehouse.spark),
        DIM_NETWORK_CELL: lambda: star.build_dim_network_cell(
            sources.sessions, sources.readings, sources.cell_sites
        ),
        DIM_DEVICE: lambda: star.build_dim_device(
            sources.sessions, sources.device_catalog
        ),
        DIM_CUSTOMER: lambda: star.build_dim_customer(sources.customer_months),
        FACT_NETWORK_PERFORMANCE: lambda: star.build_session_facts(sources.sessions),
        FACT_SIGNAL_METRICS: lambda: star.build_signal_facts(sources.readings),
        FACT_CUSTOMER_USAGE: lambda: star.build_usage_facts(
            sources.customer_months, warehouse.read(DIM_CUSTOMER.spec)
        ),
    }
    return builders[table]()


def load_dimension(
    warehouse: Warehouse, dimension: StarTable, sources: Sources
) -> Snapshot:
    """Create or replace a dimension."""
    with scratch_space(warehouse.spark):
        return _publish_dimension(
            warehouse, dimension, _build_table_rows(dimension, sources, warehouse)
        )


def _publish_dimension(
    warehouse: Warehouse, dimension: StarTable, df: DataFrame
) -> Snapshot:
    """Overwrite a dimension, failing on a surrogate key hash collision."""
    key = dimension.key
    if dimension in (DIM_NETWORK_CELL, DIM_DEVICE):
        is_duplicate_key = F.count("*").over(Window.partitionBy(key)) > 1
        collision_error = F.raise_error(
            f"{dimension.spec.name} has two rows with the same {key}"
        )
        df = df.withColumn(
            key, F.when(is_duplicate_key, collision_error).otherwise(F.col(key))
        )
    return warehouse.publish(dimension.spec, dimension.conform(df))


def _with_lineage(df: DataFrame, batch_id: str) -> DataFrame:
    if bronze.BATCH_ID_COLUMN in df.columns:
        return df
    return df.withColumns(
        {
            bronze.BATCH_ID_COLUMN: F.lit(batch_id),
            bronze.INGESTION_TIMESTAMP_COLUMN: F.current_timestamp(),
        }
    )


def _load_fact(
    warehouse: Warehouse, fact: StarTable, sources: Sources, batch_id: str
) -> Snapshot:
    fact_df = _with_lineage(_build_table_rows(fact, sources, warehouse), batch_id)
    # Assign IDs after the last shuffle, where a retried task fully replaces its own files,
    # so retries cannot write duplicate IDs.
    fact_df = rebalance_partitions(fact_df, fact.spec.partition_by).withColumn(
        fact.key, F.monotonically_increasing_id()
    )
    return warehouse.publish(fact.spec, fact.conform(fact_df), arranged=True)


def load(
    warehouse: Warehouse, sources: Sources, facts: Iterable[StarTable] = FACTS
) -> list[Snapshot]:
    """Create or replace facts after their dimensions. Both use the same sources, so every foreign key resolves."""
    facts, batch_id = list(facts), bronze.new_batch_id()
    dimensions = dict.fromkeys(
        dimension for fact in facts for dimension in fact.refers_to
    )
    run_concurrently(
        warehouse.spark,
        lambda dimension: load_dimension(warehouse, dimension, sources),
        dimensions,
    )
    return run_concurrently(
        warehouse.spark,
        lambda fact: _load_fact(warehouse, fact, sources, batch_id),
        facts,
    )


def _insert_new_dimension_rows(
    warehouse: Warehouse,
    dimension: StarTable,
    incoming_df: DataFrame,
    natural_key: Sequence[str],
) -> None:
    existing_df = warehouse.read(dimension.spec)
    new_df = materialize(anti_join(incoming_df, existing_df, natural_key), "unseen")
    if not new_df.isEmpty():
        _publish_dimension(warehouse, dimension, existing_df.unionByName(new_df))


def upsert_session_facts(
    warehouse: Warehouse,
    batch_df: DataFrame,
    cell_sites_df: DataFrame,
    devices_df: DataFrame,
) -> Snapshot:
    """Upsert new, late and corrected raw sessions into the fact table, rewriting only the affected hourly partitions.

    New cells and devices are inserted first, so foreign keys resolve even if the load is interrupted. A corrected
    session keeps its surrogate key, and reloading a batch changes no key or measure.
    """
    fact = FACT_NETWORK_PERFORMANCE
    spark = warehouse.spark
    table = warehouse.table(fact.spec)
    merge_keys = ["event_timestamp", "location", "device_key"]
    with scratch_space(spark):
        sessions_df = materialize(
            _with_lineage(silver.SESSIONS.clean(batch_df), bronze.new_batch_id()),
            "delivery",
        )
        _insert_new_dimension_rows(
            warehouse,
            DIM_NETWORK_CELL,
            star.build_referenced_cells(
                star.select_session_foreign_keys(sessions_df), cell_sites_df
            ),
            star.CELL_NATURAL_KEY,
        )
        _insert_new_dimension_rows(
            warehouse,
            DIM_DEVICE,
            star.build_dim_device(sessions_df, devices_df),
            ["device_model"],
        )

        snapshot, incoming_df = table.snapshot(), star.build_session_facts(sessions_df)
        affected_partitions = snapshot.restrict(
            "time_key", get_partition_values(incoming_df, "time_key")
        )
        locations_df = warehouse.read(DIM_NETWORK_CELL.spec).select(
            "cell_key", "location"
        )
        existing_df = salted_join(
            affected_partitions.rows(), locations_df, "cell_key", fact.key
        )

        last_key = (
            snapshot.notes.get(_LAST_KEY_METADATA_KEY)
            or snapshot.rows().agg(F.max(fact.key)).first()[0]
            or 0
        )
        incoming_df = with_row_number(incoming_df, merge_keys, "number").join(
            existing_df.select(*merge_keys, fact.key), merge_keys, "left"
        )
        incoming_df = incoming_df.withColumn(
            fact.key, F.coalesce(fact.key, F.col("number") + last_key)
        )
        merged_df = replace_by_key(existing_df, incoming_df, merge_keys)
        metadata = {_LAST_KEY_METADATA_KEY: last_key + sessions_df.count()}
        return warehouse.register(
            table.write(
                fact.conform(merged_df),
                "MERGE",
                instead_of=affected_partitions.folders,
                notes=metadata,
            )
        )


def check_foreign_keys(
    warehouse: Warehouse, facts: Iterable[StarTable] = FACTS
) -> DataFrame:
    """Count the orphaned rows for each fact table and foreign key. Parquet does not enforce key constraints."""

    def count_fact_orphans(fact: StarTable) -> DataFrame:
        parent_keys = {
            f"{fact.spec.name}.{dimension.key}": warehouse.read(dimension.spec).select(
                dimension.key
            )
            for dimension in fact.refers_to
        }
        return checks.count_orphans(warehouse.read(fact.spec), parent_keys)

    return union_all(run_concurrently(warehouse.spark, count_fact_orphans, facts))


def audit(warehouse: Warehouse) -> DataFrame:
    """Validate the seven catalog tables, and return each one's row count, linked row count and comments.

    A dimension row is linked if any fact references it, and a fact row if each foreign key matches exactly one
    dimension row. Raises :class:`StarIntegrityError` for an unlinked fact row or a null required value.
    """
    spark = warehouse.spark

    def count_by_key(table: StarTable) -> DataFrame:
        key_columns = [dimension.key for dimension in table.refers_to] or [table.key]
        aggregations = alias_columns(
            rows=F.count("*"), incomplete=F.count_if(any_null(table.never_null))
        )
        return materialize(
            spark.table(warehouse.sql_name(table.spec))
            .groupBy(*key_columns)
            .agg(*aggregations),
            "keys",
        )

    def get_linked_counts(table: StarTable) -> DataFrame:
        keys_df = key_counts[table]
        for dimension in table.refers_to:
            keys_df = keys_df.join(
                key_counts[dimension].filter(F.col("rows") == 1),
                dimension.key,
                "left_semi",
            )
        if foreign_key_dfs := [
            key_counts[fact].select(table.key)
            for fact in FACTS
            if table in fact.refers_to
        ]:
            keys_df = keys_df.join(
                union_all(foreign_key_dfs).distinct(), table.key, "left_semi"
            )
        return keys_df.select(F.col("rows").alias("linked"))

    def audit_table(table: StarTable) -> tuple:
        totals_df = union_all([key_counts[table], get_linked_counts(table)]).agg(
            *map(F.sum, ("rows", "incomplete", "linked"))
        )
        row_count, incomplete_count, linked_count = totals_df.fillna(0).first()
        if incomplete_count or (table.refers_to and linked_count < row_count):
            details = f"{linked_count} are linked and {incomplete_count} incomplete"
            raise StarIntegrityError(
                f"of {row_count} rows in {table.spec.name}, {details}"
            )
        table_name = warehouse.sql_name(table.spec)
        commented_columns = (
            field.name
            for field in spark.table(table_name).schema
            if field.metadata.get("comment")
        )
        return (
            table.spec.name,
            row_count,
            linked_count,
            spark.catalog.getTable(table_name).description,
            ",".join(commented_columns),
        )

    with scratch_space(spark):
        all_tables = (*DIMENSIONS, *FACTS)
        key_counts = dict(
            zip(
                all_tables,
                run_concurrently(spark, count_by_key, all_tables),
                strict=True,
            )
        )
        report_rows = run_concurrently(spark, audit_table, all_tables)
    report_schema = "table_name string, row_count bigint, linked_rows bigint, table_comment string, commented_columns string"
    return create_small_dataframe(spark, report_rows, report_schema)


def refresh(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Create or replace all seven tables, and :func:`audit` them."""
    load(warehouse, sources)
    return audit(warehouse)
