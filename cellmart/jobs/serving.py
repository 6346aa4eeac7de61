"""Serve SQL queries on the most used gold tables, keeping their statistics and caches up to date."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cellmart.jobs import tables
from cellmart.sources import catalog
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse

CACHED_TABLES = (tables.NETWORK_KPIS.gold, tables.CHURN_ANALYSIS.gold)

# The most frequent dashboard query.
LATENCY_BY_LOCATION = "SELECT location, avg(avg_latency_ms) AS avg_latency_ms FROM gold_network_kpis GROUP BY location"


class Statistics(NamedTuple):
    """Catalog statistics available to the optimizer: the row count and the columns with column-level statistics."""

    row_count: int | None
    columns: list[str]


class GoldService:
    """An isolated SQL session on a warehouse's database, with cost-based optimization enabled.

    Before each query it checks for new table versions and refreshes their catalog entries, statistics and
    caches. Exiting a ``with`` block uncaches the tables.
    """

    def __init__(
        self, warehouse: Warehouse, specs: Sequence[TableSpec] = CACHED_TABLES
    ):
        self._warehouse = warehouse.in_new_session()
        self._spark = self._warehouse.spark
        self._spark.conf.set("spark.sql.cbo.enabled", "true")
        self._tables = {spec: self._warehouse.table(spec) for spec in specs}
        self._served: dict[TableSpec, range] = {}
        self._in_memory = False
        self._catch_up()
        self._spark.catalog.setCurrentDatabase(warehouse.database)

    def __enter__(self) -> GoldService:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def _catch_up(self) -> None:
        for spec, table in self._tables.items():
            if self._served.get(spec) != (versions := table.versions()):
                table_name = self._warehouse.sql_name(spec)
                self._spark.sql(f"UNCACHE TABLE IF EXISTS {table_name}")
                self._warehouse.register(table.snapshot())
                catalog.compute_statistics(self._spark, table_name)
                if self._in_memory:
                    self._spark.sql(f"CACHE TABLE {table_name}")
                self._served[spec] = versions

    def keep_in_memory(self) -> None:
        """Cache the tables on the executors. Partitions that do not fit spill to disk, and lost ones are reread."""
        self._catch_up()
        self._in_memory = True
        for spec in self._tables:
            self._spark.sql(f"CACHE TABLE {self._warehouse.sql_name(spec)}")

    def release(self) -> None:
        """Uncache the tables; later queries read from storage."""
        self._in_memory = False
        for spec in self._tables:
            self._spark.sql(f"UNCACHE TABLE IF EXISTS {self._warehouse.sql_name(spec)}")

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the latest table versions."""
        self._catch_up()
        return self._spark.sql(statement)

    def seconds_for(self, query: str) -> float:
        """Run a query to completion and return the elapsed time in seconds."""
        start_time = time.perf_counter()
        self.sql(query).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - start_time

    def is_served_from_memory(self, query: str) -> bool:
        """Return whether the query plan reads from the cache."""
        return "InMemoryRelation" in self.sql(f"EXPLAIN {query}").first().plan

    def statistics(self, spec: TableSpec) -> Statistics:
        """Return the current catalog statistics for a table."""
        table_name = self._warehouse.sql_name(spec)
        details = {
            row.col_name: row.data_type
            for row in self.sql(f"DESCRIBE EXTENDED {table_name}").collect()
        }
        row_count_match = re.search(r"(\d+) rows", details.get("Statistics", ""))

        def has_column_stats(column: str) -> bool:
            stats_df = self._spark.sql(
                f"DESCRIBE EXTENDED {table_name} {catalog.identifier(column)}"
            )
            return dict(stats_df.collect())["num_nulls"] != "NULL"

        return Statistics(
            row_count_match and int(row_count_match[1]),
            list(filter(has_column_stats, self._spark.table(table_name).columns)),
        )
