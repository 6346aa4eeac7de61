"""Register stored tables in the Spark catalog so SQL can query them by name.

Each entry is an external Parquet table whose partitions point to the directories of one snapshot, so dropping
it deletes no data. Tables that accept appends have the write ID as an additional partition column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cellmart.sources.table import WRITE_ID_COLUMN, Snapshot, Table

_WRITE_ID_COLUMN = "_write_id"
_VERSION_PROPERTY = "cellmart.version"
_PARTITIONS_PER_STATEMENT = 500

# SET LOCATION keeps partitions visible to readers but takes one statement each. Above this limit, drop and re-add them.
_MOST_MOVES = 8

# Partition values come from the data. Spark would substitute an unescaped ${name} even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def identifier(*parts: str) -> str:
    """Return a backtick-quoted, dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _sql_literal(text: str | None) -> str:
    return "NULL" if text is None else f"'{text.translate(_ESCAPES)}'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(database)} LOCATION {_sql_literal(location)}"
    )


def _partition_columns(snapshot: Snapshot) -> list[str]:
    return [
        *snapshot.partition_by,
        *([_WRITE_ID_COLUMN] if snapshot.table.spec.takes_appends else []),
    ]


def _build_table_ddl(snapshot: Snapshot) -> str:
    """Build the part of the CREATE TABLE statement that follows the table name."""
    spec = snapshot.table.spec
    location = snapshot.table.data_path
    write_id_fields = (
        [StructField(_WRITE_ID_COLUMN, StringType())] if spec.takes_appends else []
    )
    clauses = [
        f"({StructType([*snapshot.schema.toNullable(), *write_id_fields]).toDDL()}) USING parquet"
    ]
    if spec.comment:
        clauses.append(f"COMMENT {_sql_literal(spec.comment)}")
    if columns := _partition_columns(snapshot):
        clauses.append(f"PARTITIONED BY ({', '.join(map(identifier, columns))})")
    else:
        location += f"/{snapshot.folders[0] if snapshot.folders else 'none'}"
    return f"{' '.join(clauses)} LOCATION {_sql_literal(location)}"


def _get_partition_locations(snapshot: Snapshot) -> dict[str, str]:
    """Map each partition directory's PARTITION clause to its LOCATION clause."""
    columns = _partition_columns(snapshot)
    root = snapshot.table.data_path

    def build_partition_clause(folder: str) -> str:
        values = snapshot.partition_of(folder)
        values[_WRITE_ID_COLUMN] = values[WRITE_ID_COLUMN]
        resolved_values = {
            column: snapshot.texts_by_digest.get(values[column], values[column])
            for column in columns
        }
        return f"PARTITION ({', '.join(f'{identifier(column)} = {_sql_literal(text)}' for column, text in resolved_values.items())})"

    return {
        build_partition_clause(folder): f"LOCATION {_sql_literal(f'{root}/{folder}')}"
        for folder in snapshot.folders
        if columns
    }


def _format_version_tag(snapshot: Snapshot) -> str:
    return f"{snapshot.version} of {snapshot.committed_at}"


def _get_registered_snapshot(table: Table, name: str) -> Snapshot | None:
    """Return the snapshot of this table that an existing catalog entry points to, if any."""
    version_tag = dict(table.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _VERSION_PROPERTY
    )
    if (
        version_tag is None
        or (version := int(version_tag.partition(" ")[0])) not in table.versions()
    ):
        return None
    snapshot = table.snapshot(version)
    return snapshot if _format_version_tag(snapshot) == version_tag else None


def register(snapshot: Snapshot, database: str) -> None:
    """Register a snapshot in the catalog as ``<database>.<table>``.

    An up-to-date entry is left unchanged, preserving its statistics. After a write to part of the
    table, only the changed partitions are updated.
    """
    spark = snapshot.table.spark
    name = identifier(database, snapshot.table.spec.name)
    exists = spark.catalog.tableExists(name)
    previous_snapshot = (
        _get_registered_snapshot(snapshot.table, name) if exists else None
    )
    if previous_snapshot and previous_snapshot.version == snapshot.version:
        return
    if previous_snapshot and (
        previous_snapshot.replaced_in,
        _build_table_ddl(previous_snapshot),
    ) == (snapshot.replaced_in, _build_table_ddl(snapshot)):
        # Clear the version tag first so an interrupted update is not mistaken for either version.
        spark.sql(
            f"ALTER TABLE {name} UNSET TBLPROPERTIES ({_sql_literal(_VERSION_PROPERTY)})"
        )
        current_locations = _get_partition_locations(previous_snapshot)
    else:
        if exists:
            _drop_table(spark, name)
        spark.sql(f"CREATE TABLE {name} {_build_table_ddl(snapshot)}")
        current_locations = {}
    _sync_partitions(spark, name, current_locations, _get_partition_locations(snapshot))
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_sql_literal(_VERSION_PROPERTY)} = {_sql_literal(_format_version_tag(snapshot))})"
    )


def _sync_partitions(
    spark: SparkSession, name: str, placed: Mapping[str, str], wanted: Mapping[str, str]
) -> None:
    def alter_in_batches(action: str, separator: str, clauses: Sequence[str]) -> None:
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            batch = clauses[start : start + _PARTITIONS_PER_STATEMENT]
            spark.sql(f"ALTER TABLE {name} {action} {separator.join(batch)}")

    outdated = [
        partition
        for partition, location in placed.items()
        if wanted.get(partition) != location
    ]
    missing = [
        partition
        for partition, location in wanted.items()
        if placed.get(partition) != location
    ]
    relocated = set(outdated) & set(missing) if len(outdated) <= _MOST_MOVES else set()
    for partition in relocated:
        spark.sql(f"ALTER TABLE {name} {partition} SET {wanted[partition]}")
    alter_in_batches(
        "DROP",
        ", ",
        [partition for partition in outdated if partition not in relocated],
    )
    alter_in_batches(
        "ADD",
        " ",
        [
            f"{partition} {wanted[partition]}"
            for partition in missing
            if partition not in relocated
        ],
    )


def _drop_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(
            f"{name} is a managed table, and replacing its entry would delete its data"
        )
    spark.sql(f"DROP TABLE {name}")


def compute_statistics(spark: SparkSession, name: str) -> None:
    """Compute a registered table's size, row count and column statistics for the optimizer."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
