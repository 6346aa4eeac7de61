"""Tests for star schema loads: the time dimension, stable surrogate keys and declared constraints."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from cellmart.jobs import star as loads
from cellmart.plans import silver, star
from cellmart.queries.definitions import load_definition
from cellmart.sources import feeds
from tests.support.compare import get_physical_plan, collect_sorted_values
from tests.support.files import list_data_files, stopping_before_commit
from tests.support.rows import frame, minutes_after_noon, reading, session, subscriber

JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 28)


def cleaned(spark, cleaning, rows):
    return cleaning.clean(frame(spark, cleaning.feed, rows))


@pytest.fixture
def sources(spark):
    sessions = [
        session(minutes_after_noon(0), carrier="x", band=None),
        session(minutes_after_noon(1), carrier=None, band="x"),
        session(minutes_after_noon(60), carrier=None, band=None, network_type="5G SA"),
        session(minutes_after_noon(2), device_model=None),
        session(datetime(2027, 1, 1, tzinfo=UTC)),
    ]
    monthly_snapshots = [
        subscriber("A", snapshot_date=JANUARY),
        subscriber("A", snapshot_date=FEBRUARY, partner="Yes"),
    ]
    return SimpleNamespace(
        sessions=cleaned(spark, silver.SESSIONS, sessions),
        readings=cleaned(
            spark,
            silver.SIGNAL,
            [reading(), reading(minutes_after_noon(1), network_type=None)],
        ),
        customer_months=cleaned(spark, silver.CUSTOMER_MONTHS, monthly_snapshots),
        cell_sites=frame(spark, feeds.CELL_SITES, []),
        device_catalog=frame(spark, feeds.DEVICE_CATALOG, []),
    )


def test_dim_time_matches_sql_definition(spark):
    dim_time_df = star.dim_time(spark)
    expected = duckdb.sql(load_definition("dim_time"))
    assert dim_time_df.columns == expected.columns
    assert collect_sorted_values(dim_time_df, *dim_time_df.columns) == sorted(
        expected.fetchall()
    )
    assert dim_time_df.count() == (4 * 365 + 1) * 24


def test_foreign_keys_resolve_until_dimension_row_is_deleted(warehouse, sources):
    fact_snapshots = loads.load(warehouse, sources)
    assert [snapshot.rows_written for snapshot in fact_snapshots] == [3, 2, 2]
    for table in (*loads.DIMENSIONS, *loads.FACTS):
        assert (
            warehouse.read(table.spec).schema.simpleString()
            == table.schema.simpleString()
        )
    assert len(set(collect_sorted_values(fact_snapshots[0].rows(), "cell_key"))) == 3
    assert None not in collect_sorted_values(
        fact_snapshots[0].rows(), "_batch_id"
    ) + collect_sorted_values(fact_snapshots[2].rows(), "_ingestion_timestamp")
    assert (
        collect_sorted_values(
            loads.check_foreign_keys(warehouse), "orphan_rows", "null_key_rows"
        )
        == [(0, 0)] * 7
    )

    dim_time_df = warehouse.read(loads.DIM_TIME.spec)
    dim_cell_df = warehouse.read(loads.DIM_NETWORK_CELL.spec)
    plan = get_physical_plan(
        star.daily_latency(fact_snapshots[0].rows(), dim_time_df, dim_cell_df, 2025)
    )
    assert re.search("PartitionFilters: .*>= 2025000000", plan)

    warehouse.publish(loads.DIM_TIME.spec, dim_time_df.filter("time_key <> 2025052813"))
    violations_df = loads.check_foreign_keys(warehouse).filter("orphan_rows > 0")
    assert collect_sorted_values(violations_df, "relation", "orphan_rows") == [
        ("fact_network_performance.time_key", 1)
    ]
    with pytest.raises(
        loads.StarIntegrityError,
        match="of 3 rows in fact_network_performance, 2 are linked",
    ):
        loads.audit(warehouse)


def test_upsert_preserves_keys_and_other_partitions_and_is_idempotent_after_interruption(
    warehouse, sources
):
    fact = loads.FACT_NETWORK_PERFORMANCE
    (initial,) = loads.load(warehouse, sources, [fact])
    corrected_row = session(carrier="y", download_mbps=77.0)
    new_row = session(location="Abbey", device_model="Slate")
    batch_df = frame(warehouse.spark, feeds.NETWORK_SESSIONS, [corrected_row, new_row])

    def upsert_batch():
        return loads.upsert_session_facts(
            warehouse, batch_df, sources.cell_sites, sources.device_catalog
        )

    with stopping_before_commit(fact.spec):
        upsert_batch()
    upserted = upsert_batch()
    replayed = upsert_batch()
    columns = ("perf_id", "cell_key", "device_key", "download_mbps")
    assert collect_sorted_values(replayed.rows(), *columns) == collect_sorted_values(
        upserted.rows(), *columns
    )
    assert collect_sorted_values(upserted.rows(), "download_mbps") == [
        77.0,
        200.0,
        200.0,
        200.0,
    ]
    assert set(collect_sorted_values(initial.rows(), "perf_id")) < set(
        collect_sorted_values(upserted.rows(), "perf_id")
    )
    assert collect_sorted_values(
        loads.check_foreign_keys(warehouse, [fact]), "orphan_rows"
    ) == [0, 0, 0]
    assert (
        list_data_files(initial) & list_data_files(replayed)
        == list_data_files(initial.restrict("time_key", [2025052813]))
        != set()
    )
    cell_table = warehouse.table(loads.DIM_NETWORK_CELL.spec)
    assert set(collect_sorted_values(cell_table.read(0), "cell_key", "carrier")) < set(
        collect_sorted_values(cell_table.read(), "cell_key", "carrier")
    )


def test_new_monthly_snapshot_preserves_existing_customer_keys(spark):
    january = [subscriber(customer_id, snapshot_date=JANUARY) for customer_id in "BDF"]
    february = [
        subscriber(customer_id, snapshot_date=FEBRUARY, partner="Yes")
        for customer_id in "ABC"
    ]
    before, after = (
        collect_sorted_values(
            star.build_dim_customer(cleaned(spark, silver.CUSTOMER_MONTHS, rows)),
            "customer_key",
            "customer_id",
        )
        for rows in (january, february + january)
    )
    assert after[:3] == before and len(after) == 6


def test_not_null_violation_fails_load(spark):
    dim_time_df = star.dim_time(spark, JANUARY, JANUARY).withColumn(
        "hour", F.nullif(F.col("hour"), F.lit(3))
    )
    with pytest.raises(Exception, match="dim_time.hour must not be null"):
        loads.DIM_TIME.conform(dim_time_df).collect()


def test_surrogate_key_collision_prevents_publishing(warehouse, sources, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1))
    with pytest.raises(Exception, match="same cell_key"):
        loads.load_dimension(warehouse, loads.DIM_NETWORK_CELL, sources)
    assert warehouse.table(loads.DIM_NETWORK_CELL.spec).latest() is None
