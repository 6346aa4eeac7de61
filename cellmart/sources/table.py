"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one. Here every write goes to a new
directory and is then committed by a one-line JSON manifest that lists the table's directories::

    <table>/data/write_id=000000000-5f2c9e01/event_date=2025-05-28/network_type=5G/part-....parquet
    <table>/versions/000000000.json

An interrupted job therefore leaves the table unchanged, and earlier versions stay readable. Reading a
version is a plain scan of its directories. Each table supports a single writer at a time.
"""

from __future__ import annotations

import dataclasses
import hashlib
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cellmart.functions import alias_columns
from cellmart.operators.layout import FILE_ORDER, rebalance_partitions
from cellmart.sources.folders import Folder, escape_glob

WRITE_ID_COLUMN = "write_id"

# Operations that rewrite files without changing the data.
COMPACT, CLUSTER = "COMPACT", "CLUSTER"

# Partition values that are unsafe as directory names are stored in the data files, with a digest in the path.
# Escaping can triple a value's length, and file systems allow 255 bytes per name.
_MAX_PARTITION_VALUE_LENGTH = 70
_DIGEST_PREFIX = "__MD5__"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NULL_PARTITION_VALUES = ("", _HIVE_DEFAULT_PARTITION)


class MissingVersionError(LookupError):
    """A table has not been written, or not in the version or by the time asked for."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name and layout. Multiple directories per partition are allowed only with ``takes_appends``."""

    name: str
    layer: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    takes_appends: bool = False
    comment: str | None = None


@dataclass(frozen=True)
class Snapshot:
    """One version of a table, optionally restricted to a subset of its partitions.

    ``notes`` are table properties set by jobs; they carry over until the table is overwritten. ``replaced_in``
    is the version of the last full overwrite. ``counts`` holds the metrics of this version's write.
    """

    table: Table
    version: int
    operation: str
    schema: StructType
    partition_by: list[str]
    write: str = ""
    folders: list[str] = dataclasses.field(default_factory=list)
    unfit_values: dict[str, list[str]] = dataclasses.field(default_factory=dict)
    counts: dict[str, int] = dataclasses.field(default_factory=dict)
    notes: dict[str, Any] = dataclasses.field(default_factory=dict)
    replaced_in: int = 0
    committed_at: str = ""

    @property
    def rows_written(self) -> int:
        """The number of rows written by this version's commit."""
        return self.counts.get("rows_written", 0)

    @property
    def writes(self) -> list[str]:
        """The top-level write directories referenced by this snapshot, oldest first."""
        return sorted({folder.partition("/")[0] for folder in self.folders})

    @property
    def file_schema(self) -> StructType:
        """The table schema plus the internal metadata columns."""
        metadata_columns = [
            *map(_unsafe_value_column, self.unfit_values),
            WRITE_ID_COLUMN,
        ]
        return StructType(
            [
                *self.schema,
                *(StructField(name, StringType()) for name in metadata_columns),
            ]
        )

    @property
    def is_one_write(self) -> bool:
        """Whether the snapshot consists of exactly the directories created by this version's write."""
        return (
            self.writes == [self.write]
            and len(self.folders) == self.counts["folders_written"]
        )

    @cached_property
    def texts_by_digest(self) -> dict[str, str]:
        """A mapping from each digest used in a directory name to its original partition value."""
        originals = (
            value
            for values in self.unfit_values.values()
            for value in values
            if value not in _NULL_PARTITION_VALUES
        )
        return {_normalize_partition_value(value): value for value in originals}

    def partition_of(self, folder: str) -> dict[str, str | None]:
        """Parse the write id and the partition values, as strings, from a directory path."""
        pairs = (part.split("=", 1) for part in folder.split("/"))
        return {
            name: None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for name, value in pairs
        }

    def restrict(self, column: str, values: Iterable[object]) -> Snapshot:
        """Prune the snapshot to the given values of a partition column. Pruned directories are never listed."""
        normalized_values = {
            None if value is None else _normalize_partition_value(str(value))
            for value in values
        }
        return self.only(
            folder
            for folder in self.folders
            if self.partition_of(folder)[column] in normalized_values
        )

    def added(self) -> Snapshot:
        """Restrict the snapshot to the rows written by this version's commit."""
        return self.only(
            folder for folder in self.folders if folder.partition("/")[0] == self.write
        )

    def only(self, folders: Iterable[str]) -> Snapshot:
        """Restrict the snapshot to the given directories."""
        return dataclasses.replace(self, folders=list(folders))

    def scan(self, file_format: str, schema: StructType) -> DataFrame:
        """Read the snapshot's directories in a single scan, with their partition values as columns."""
        spark = self.table.spark
        root = self.table.data_path
        if not self.folders:
            return spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        paths = [
            escape_glob(f"{root}/{name}")
            for name in (self.writes if self.is_one_write else self.folders)
        ]
        return (
            spark.read.format(file_format)
            .schema(schema)
            .option("basePath", root)
            .load(paths)
        )

    def rows(self) -> DataFrame:
        """Read the snapshot as a DataFrame, restoring the original partition values."""
        df = self.scan("parquet", self.file_schema)
        for name in self.unfit_values:
            # Scan these few partitions separately so that a filter on the column can still prune the rest.
            may_be_unsafe = F.isnull(name) | F.col(name).startswith(_DIGEST_PREFIX)
            restored_df = df.filter(may_be_unsafe).withColumn(
                name, F.col(_unsafe_value_column(name))
            )
            df = df.filter(~may_be_unsafe).union(restored_df)
        return df.select(self.schema.fieldNames())


def _unsafe_value_column(name: str) -> str:
    return f"_unfit_{name}"


def _normalize_partition_value(value: str) -> str | None:
    if len(value.encode()) > _MAX_PARTITION_VALUE_LENGTH or value.startswith(
        _DIGEST_PREFIX
    ):
        return (
            _DIGEST_PREFIX
            + hashlib.md5(value.encode(), usedforsecurity=False).hexdigest()
        )
    return None if value in _NULL_PARTITION_VALUES else value


def _with_safe_partition_values(
    rows: DataFrame, string_columns: Iterable[str]
) -> DataFrame:
    """Replace unsafe partition values with a digest or null, keeping the originals in a separate column."""
    for name in string_columns:
        value = F.col(name)
        needs_digest = (
            F.octet_length(value) > _MAX_PARTITION_VALUE_LENGTH
        ) | value.startswith(_DIGEST_PREFIX)
        digest = F.concat(F.lit(_DIGEST_PREFIX), F.md5(value))
        safe_value = F.when(needs_digest, digest).when(
            ~value.isin(*_NULL_PARTITION_VALUES), value
        )
        unsafe_value = F.when(~value.eqNullSafe(safe_value), value)
        rows = rows.withColumns(
            {_unsafe_value_column(name): unsafe_value, name: safe_value}
        )
    return rows


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Extend ``schema`` with the new columns in ``other``. Raise TypeError if column types conflict."""
    existing_types = {field.name: field.dataType for field in schema}
    for field in other:
        if existing_types.get(field.name, field.dataType) != field.dataType:
            raise TypeError(
                f"column {field.name} is stored as {existing_types[field.name]}, not {field.dataType}"
            )
    return StructType(
        [*schema, *(field for field in other if field.name not in existing_types)]
    )


class Table:
    """A versioned table. If two jobs write to it concurrently, the second to commit fails."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self.data_path = f"{self.folder.path}/data"
        self._committed: int | None = None

    def versions(self) -> range:
        """Return all committed version numbers, starting at 0."""
        # A stream commits thousands of versions, so list them once and then only probe for the next one.
        version_count = (
            len(self.folder.children("versions"))
            if self._committed is None
            else self._committed
        )
        while self.folder.exists(_version_file(version_count)):
            version_count += 1
        self._committed = version_count
        return range(version_count)

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table has no commits."""
        versions = self.versions()
        return self.snapshot(versions[-1]) if versions else None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot of a committed version, defaulting to the latest."""
        manifest_path = _version_file(
            len(self.versions()) - 1 if version is None else version
        )
        if not self.folder.exists(manifest_path):
            reason = (
                "has not been written"
                if version is None
                else f"has no version {version}"
            )
            raise MissingVersionError(
                f"table {self.spec.name} {reason} in {self.folder.path}"
            )
        manifest = self.folder.read_json(manifest_path)
        return Snapshot(
            self, **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def snapshot_at(self, timestamp: datetime) -> Snapshot:
        """Return the snapshot that was current as of ``timestamp`` (time travel)."""
        for snapshot in map(self.snapshot, reversed(self.versions())):
            if datetime.fromisoformat(snapshot.committed_at) <= timestamp:
                return snapshot
        raise MissingVersionError(
            f"table {self.spec.name} did not exist at {timestamp}"
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version, defaulting to the latest."""
        return self.snapshot(version).rows()

    def history(self) -> DataFrame:
        """Return one row per committed version with its operation, commit time, metrics and properties."""
        schema = (
            "version int, operation string, committed_at timestamp,"
            " counts map<string, bigint>, notes map<string, string>"
        )
        return self.spark.read.schema(schema).json(f"{self.folder.path}/versions")

    def write(
        self,
        rows: DataFrame,
        operation: str,
        *,
        instead_of: Iterable[str] | None,
        arranged: bool = False,
        counts: Mapping[str, Column] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit rows that replace the ``instead_of`` directories, or the whole table and its schema if None.

        The rows are rebalanced into well-sized files unless ``arranged`` indicates that the caller has already
        repartitioned them. ``counts`` are aggregate expressions to record as the version's write metrics.
        """
        version = len(self.versions())
        base = (
            self.snapshot(version - 1) if version and instead_of is not None else None
        )
        change = Snapshot(
            self,
            version,
            operation,
            schema=rows.drop(FILE_ORDER).schema.toNullable(),
            partition_by=base.partition_by if base else list(self.spec.partition_by),
            write=f"{WRITE_ID_COLUMN}={version:09d}-{uuid.uuid4().hex[:8]}",
            notes=dict(notes or {}),
            replaced_in=version,
        )
        staged = self._store(
            rows if arranged else rebalance_partitions(rows, change.partition_by),
            change,
            counts or {},
        )
        return self._commit(
            _apply_change(base, staged, set(instead_of)) if base else staged
        )

    def replace(self, rows: DataFrame, **options: Any) -> Snapshot:
        """Overwrite the table's data and schema. Options are passed to :meth:`write`."""
        return self.write(rows, "WRITE", instead_of=None, **options)

    def append(self, rows: DataFrame, **options: Any) -> Snapshot:
        """Append rows. Columns missing from either side read as null. Options are passed to :meth:`write`."""
        return self.write(rows, "APPEND", instead_of=(), **options)

    def create(self, schema: StructType) -> Snapshot:
        """Create an empty table with the given schema if it does not exist."""
        return self.latest() or self._commit(
            Snapshot(self, 0, "CREATE", schema, list(self.spec.partition_by))
        )

    def add_column(self, name: str, data_type: DataType, comment: str) -> Snapshot:
        """Add a nullable column, if missing, as a metadata-only change. Existing rows read it as null."""
        current = self.snapshot()
        if name in current.schema.fieldNames():
            return current
        column_schema = StructType(
            [StructField(name, data_type, metadata={"comment": comment})]
        )
        change = Snapshot(
            self, current.version + 1, "ADD COLUMN", column_schema, current.partition_by
        )
        return self._commit(_apply_change(current, change, dropped=set()))

    def _store(
        self, rows: DataFrame, change: Snapshot, counts: Mapping[str, Column]
    ) -> Snapshot:
        """Write the data files for a change and return it with its directories and metrics populated.

        Metrics are observed in the write stage, where Spark counts a retried task only once.
        """
        partition_by = change.partition_by
        write_dir = change.write
        string_columns = [
            name
            for name in partition_by
            if change.schema[name].dataType == StringType()
        ]
        # At most one value per directory, so these sets are bounded like the directory list itself.
        unsafe_value_aggs = {
            column: F.collect_set(column)
            for column in map(_unsafe_value_column, string_columns)
        }
        observation = Observation()
        rows = _with_safe_partition_values(rows, string_columns).observe(
            observation,
            *alias_columns(rows_written=F.count("*"), **counts, **unsafe_value_aggs),
        )
        if FILE_ORDER in rows.columns:
            rows = rows.sortWithinPartitions(*partition_by, FILE_ORDER).drop(FILE_ORDER)
        rows.write.partitionBy(*partition_by).parquet(f"{self.data_path}/{write_dir}")

        metrics = dict(observation.get)
        unsafe_values = {
            name: sorted(values)
            for name in string_columns
            if (values := metrics.pop(_unsafe_value_column(name)))
        }
        folders = [write_dir]
        if partition_by:
            folders = [
                f"{write_dir}/{child}"
                for child in self.folder.children(
                    f"data/{write_dir}", len(partition_by)
                )
            ]
        metrics["folders_written"] = len(folders)
        return dataclasses.replace(
            change, folders=folders, unfit_values=unsafe_values, counts=metrics
        )

    def _commit(self, snapshot: Snapshot) -> Snapshot:
        snapshot = dataclasses.replace(
            snapshot, committed_at=datetime.now(UTC).isoformat()
        )
        manifest = {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        del manifest["table"]
        self.folder.create_json(_version_file(snapshot.version), manifest)
        return snapshot


def _version_file(version: int) -> str:
    return f"versions/{version:09d}.json"


def _apply_change(base: Snapshot, change: Snapshot, dropped: set[str]) -> Snapshot:
    """Build the next snapshot from ``base``, removing the ``dropped`` directories and adding those in ``change``."""
    spec = base.table.spec
    folders = [
        *(folder for folder in base.folders if folder not in dropped),
        *change.folders,
    ]
    if not spec.takes_appends and len(
        {folder.partition("/")[2] for folder in folders}
    ) < len(folders):
        raise ValueError(
            f"{spec.name} takes no appends: a write must replace the partitions that it has rows for"
        )
    unsafe_values = {
        name: sorted({*values, *base.unfit_values.get(name, ())})
        for name, values in change.unfit_values.items()
    }
    return dataclasses.replace(
        change,
        schema=_merge_schemas(base.schema, change.schema),
        folders=folders,
        unfit_values=base.unfit_values | unsafe_values,
        notes=base.notes | change.notes,
        replaced_in=base.replaced_in,
    )
