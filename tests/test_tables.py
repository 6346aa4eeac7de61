"""Tests for table storage: atomic writes, time travel, edge-case partition values and catalog registration."""

from __future__ import annotations

import re
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellmart import session
from cellmart.sources import catalog
from cellmart.sources.feeds import DOUBLE
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse
from tests.support.compare import get_physical_plan, collect_sorted_values
from tests.support.files import list_data_files, local, stopping_before_commit
from tests.support.odd import EDGE_CASE_STRINGS

APPEND_TABLE = TableSpec("plain", "test", takes_appends=True)
PARTITIONED_APPEND_TABLE = TableSpec(
    "by_kind", "test", partition_by=("kind",), takes_appends=True
)
OVERWRITE_TABLE = TableSpec("replaced_whole", "test")
PARTITIONED_OVERWRITE_TABLE = TableSpec(
    "replaced_by_kind", "test", partition_by=("kind",)
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "kind string, id int")


def read_catalog_table(warehouse, spec):
    warehouse.register(warehouse.table(spec).snapshot())
    return warehouse.spark.table(f"{warehouse.database}.{spec.name}")


@pytest.mark.parametrize(
    "spec", [APPEND_TABLE, PARTITIONED_APPEND_TABLE], ids=lambda spec: spec.name
)
def test_time_travel_reads_every_version(warehouse, rows, spec):
    table = warehouse.table(spec)
    table.replace(rows(("a", 1)))
    after_first_write = datetime.now(UTC)
    table.append(rows(("a", 2), (None, 3)))
    assert collect_sorted_values(read_catalog_table(warehouse, spec), "id", "kind") == [
        (1, "a"),
        (2, "a"),
        (3, None),
    ]
    table.replace(rows((None, 4)))

    assert [
        collect_sorted_values(table.read(version), "id") for version in table.versions()
    ] == [[1], [1, 2, 3], [4]]
    assert table.snapshot_at(after_first_write).version == 0
    assert collect_sorted_values(table.history(), "version", "operation") == [
        (0, "WRITE"),
        (1, "APPEND"),
        (2, "WRITE"),
    ]
    assert collect_sorted_values(read_catalog_table(warehouse, spec), "id", "kind") == [
        (4, None)
    ]


def test_missing_version_raises_lookup_error(warehouse, rows):
    table = warehouse.table(APPEND_TABLE)
    with pytest.raises(LookupError):
        table.read()
    table.replace(rows(("a", 1)))
    with pytest.raises(LookupError):
        table.read(1)
    with pytest.raises(LookupError):
        table.snapshot_at(datetime(2000, 1, 1, tzinfo=UTC))


def test_failed_or_interrupted_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table(PARTITIONED_APPEND_TABLE)
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(rows(("a", 2), ("b", 0)).withColumn("inverse", 1 / F.col("id")))
    with stopping_before_commit(PARTITIONED_APPEND_TABLE):
        table.append(rows(("a", 3)))
    table.append(rows(("a", 4)))
    assert (
        collect_sorted_values(table.read(), "id")
        == collect_sorted_values(
            read_catalog_table(warehouse, PARTITIONED_APPEND_TABLE), "id"
        )
        == [1, 4]
    )


def test_supports_arbitrary_string_partition_values(warehouse, rows):
    special_values = (
        ".",
        "..",
        "_x",
        "a\nb",
        "a:b",
        "a+b",
        "{a,b}",
        "#",
        "%",
        "?" * 70,
        "${spark.app.name}",
        "__MD5__",
    )
    expected = list(enumerate([*EDGE_CASE_STRINGS, *special_values]))
    table = warehouse.table(PARTITIONED_APPEND_TABLE)
    table.replace(rows(*((kind, row_id) for row_id, kind in expected)))
    assert table.read().columns == ["kind", "id"]
    assert collect_sorted_values(table.read(), "id", "kind") == expected
    assert all(
        table.snapshot().restrict("kind", [kind]).folders for _, kind in expected
    )

    table.append(rows(("007", 99)))
    assert collect_sorted_values(table.read(), "id", "kind") == [*expected, (99, "007")]
    # Spark's catalog cannot represent these two partition values, so they are read as null.
    expected_in_catalog = [
        (row_id, None if kind in ("", "__HIVE_DEFAULT_PARTITION__") else kind)
        for row_id, kind in expected
    ]
    assert collect_sorted_values(
        read_catalog_table(warehouse, PARTITIONED_APPEND_TABLE), "id", "kind"
    ) == [*expected_in_catalog, (99, "007")]


def test_long_partition_values_and_appends_preserve_catalog_table_type_and_schema(
    warehouse, rows
):
    spark = warehouse.spark
    table = warehouse.table(PARTITIONED_APPEND_TABLE)
    table_name = warehouse.sql_name(PARTITIONED_APPEND_TABLE)
    long_value = "é," * 1000
    catalog_entries = []
    for row_id, kind in enumerate(["a", long_value, "a", long_value]):
        table.append(rows((kind, row_id)))
        catalog_entries.append(
            (
                read_catalog_table(warehouse, PARTITIONED_APPEND_TABLE).schema,
                spark.catalog.getTable(table_name).tableType,
            )
        )
    assert catalog_entries == [(catalog_entries[0][0], "EXTERNAL")] * 4
    assert spark.sql(f"SHOW PARTITIONS {table_name}").count() == 4
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS")
    assert collect_sorted_values(
        spark.table(table_name).filter(F.col("kind") == long_value), "id"
    ) == [1, 3]


@pytest.mark.parametrize("most_moves", [0, 8])
def test_catalog_reflects_added_replaced_and_dropped_partitions(
    warehouse, rows, monkeypatch, most_moves
):
    monkeypatch.setattr(catalog, "_MOST_MOVES", most_moves)
    table = warehouse.table(PARTITIONED_OVERWRITE_TABLE)
    initial_snapshot = warehouse.publish(
        PARTITIONED_OVERWRITE_TABLE, rows(("a", 1), ("b", 2), (None, 3), ("c", 4))
    )
    table.write(
        rows(("a", 10), ("d", 50)),
        "MERGE",
        instead_of=initial_snapshot.restrict("kind", ["a", "b", None]).folders,
    )
    assert collect_sorted_values(
        read_catalog_table(warehouse, PARTITIONED_OVERWRITE_TABLE), "id"
    ) == [4, 10, 50]
    with pytest.raises(ValueError, match="takes no appends"):
        table.append(rows(("a", 11)))


@pytest.mark.parametrize(
    "spec",
    [
        APPEND_TABLE,
        PARTITIONED_APPEND_TABLE,
        OVERWRITE_TABLE,
        PARTITIONED_OVERWRITE_TABLE,
    ],
    ids=lambda spec: spec.name,
)
def test_empty_table_preserves_schema(warehouse, rows, spec):
    table = warehouse.table(spec)
    for make_empty in (
        lambda: table.create(rows().schema),
        lambda: table.replace(rows()),
    ):
        make_empty()
        assert table.read().dtypes == rows().dtypes
        assert (
            collect_sorted_values(table.read(), "id")
            == collect_sorted_values(read_catalog_table(warehouse, spec), "id")
            == []
        )


def test_add_column_does_not_rewrite_data_files(warehouse, rows):
    table = warehouse.table(PARTITIONED_APPEND_TABLE)
    before = table.replace(rows(("a", 1)))
    after = table.add_column("score", DOUBLE, "It's new")
    assert list_data_files(after) == list_data_files(before)
    assert table.add_column("score", DOUBLE, "again").version == after.version

    table.append(rows(("a", 2)).withColumn("score", F.lit(7.0)))
    assert collect_sorted_values(
        read_catalog_table(warehouse, PARTITIONED_APPEND_TABLE), "id", "score"
    ) == [(1, None), (2, 7.0)]
    assert ("score", "double", "It's new") in warehouse.spark.sql(
        f"DESCRIBE {warehouse.database}.by_kind"
    ).collect()


def test_column_type_change_requires_overwrite(warehouse, rows):
    table = warehouse.table(APPEND_TABLE)
    string_id_df = rows(("a", 2)).withColumn("id", F.lit("two"))
    table.replace(rows(("a", 1)))
    with pytest.raises(TypeError):
        table.append(string_id_df)
    assert collect_sorted_values(table.read(), "id") == [1]
    assert collect_sorted_values(table.replace(string_id_df).rows(), "id") == ["two"]


def test_conflicting_concurrent_write_fails_without_committing(
    warehouse, rows, monkeypatch
):
    table = warehouse.table(PARTITIONED_APPEND_TABLE)
    table.replace(rows(("a", 1)))

    def commit_after_concurrent_append(*args):
        monkeypatch.undo()
        warehouse.table(PARTITIONED_APPEND_TABLE).append(rows(("a", 2)))
        table.folder.create_json(*args)

    monkeypatch.setattr(table.folder, "create_json", commit_after_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(rows(("a", 3)))
    assert collect_sorted_values(table.read(), "id") == [1, 2]


@pytest.mark.parametrize(
    "third_kind",
    ["c", "too long for a folder " * 20],
    ids=["plain", "with_unfit_value"],
)
def test_partition_filter_prunes_partitions(warehouse, rows, third_kind):
    table = warehouse.table(PARTITIONED_APPEND_TABLE)
    table.replace(rows(("a", 1), ("b", 2), (third_kind, 3)))
    (pruned_file,) = list_data_files(
        table.append(rows(("a", 4))).restrict("kind", ["b"])
    )
    pruned_file.write_text("Corrupted on purpose: reading this would fail.")
    for df in (table.read(), read_catalog_table(warehouse, PARTITIONED_APPEND_TABLE)):
        assert re.search(
            "PartitionFilters: .*= a", get_physical_plan(df.filter("kind = 'a'"))
        )
        assert collect_sorted_values(df.filter("kind = 'a'"), "id") == [1, 4]


def test_publish_does_not_overwrite_managed_table_with_same_name(warehouse, rows):
    warehouse.publish(PARTITIONED_APPEND_TABLE, rows(("a", 1)))
    rows(("precious", 1)).write.saveAsTable(f"{warehouse.database}.plain")
    with pytest.raises(ValueError, match="managed"):
        warehouse.publish(APPEND_TABLE, rows(("a", 2)))
    assert collect_sorted_values(
        warehouse.spark.table(f"{warehouse.database}.plain"), "kind"
    ) == ["precious"]


def test_layer_supports_custom_storage_location(spark, tmp_path, rows):
    warehouse = Warehouse(
        spark,
        str(tmp_path / "root"),
        layer_folders={"test": str(tmp_path / "elsewhere")},
    )
    (data_file,) = list_data_files(
        warehouse.table(PARTITIONED_APPEND_TABLE).replace(rows(("a", 1)))
    )
    assert data_file.is_relative_to(tmp_path / "elsewhere" / "by_kind")


class TestSharedFolder:
    def test_materialize_writes_to_configured_checkpoint_dir(self, spark):
        files = session.materialize(spark.range(3), "numbers").inputFiles()
        assert files and all(
            spark.conf.get("spark.checkpoint.dir") in file for file in files
        )

    def test_scratch_space_removes_only_its_own_tables(self, spark):
        def exists_on_disk(df):
            return all(local(file).exists() for file in df.inputFiles())

        existing_df = session.materialize(spark.range(3), "earlier")
        with session.scratch_space(spark) as persist_result:
            (scratch_df,) = session.run_concurrently(
                spark, lambda label: session.materialize(existing_df, label), ["inside"]
            )
            result_df = persist_result(scratch_df, "result")
        assert (
            exists_on_disk(existing_df),
            exists_on_disk(scratch_df),
            exists_on_disk(result_df),
        ) == (True, False, True)

    def test_cluster_does_not_fall_back_to_local_dir(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
