"""Table storage for jobs, with one directory per layer and a catalog database for SQL access."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cellmart.session import copy_session, tune_for_partitioned_tables, work_folder
from cellmart.sources import catalog
from cellmart.sources.folders import Folder
from cellmart.sources.table import Snapshot, Table, TableSpec

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "cellmart"


class Warehouse:
    """Stores tables under ``<root>/<layer>/<name>``, unless ``layer_folders`` overrides a layer's location."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        layer_folders: Mapping[str, str] | None = None,
    ):
        tune_for_partitioned_tables(spark)
        self.spark = spark
        self.root = Folder(spark, root).path
        self.database = database
        self._layer_folders = dict(layer_folders or {})
        self._registering = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared work directory, with a unique database name."""
        return cls(
            spark,
            work_folder(spark, "warehouse"),
            f"{DEFAULT_DATABASE}_{uuid.uuid4().hex[:12]}",
        )

    def in_new_session(self) -> Warehouse:
        """Return the same warehouse in a new session with an independent copy of the current SQL settings."""
        return Warehouse(
            copy_session(self.spark), self.root, self.database, self._layer_folders
        )

    def path(self, spec: TableSpec) -> str:
        """Return a table's storage path."""
        return f"{self._layer_folders.get(spec.layer) or f'{self.root}/{spec.layer}'}/{spec.name}"

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes a table."""
        return f"{self.root}/checkpoints/{spec.name}"

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, self.path(spec), spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(spec).read()

    def sql_name(self, spec: TableSpec) -> str:
        """Return the quoted, database-qualified SQL identifier of a registered table."""
        return catalog.identifier(self.database, spec.name)

    def register(self, snapshot: Snapshot) -> Snapshot:
        """Register a snapshot in the catalog under its table's name, creating the database if missing."""
        catalog.create_database(self.spark, self.database, self.root)
        with self._registering:
            catalog.register(snapshot, self.database)
        return snapshot

    def publish(self, spec: TableSpec, rows: DataFrame, **options: Any) -> Snapshot:
        """Atomically overwrite a table, register it and log its row count."""
        snapshot = self.register(self.table(spec).replace(rows, **options))
        log.info(
            "%s.%s: %d rows stored", self.database, spec.name, snapshot.rows_written
        )
        return snapshot
