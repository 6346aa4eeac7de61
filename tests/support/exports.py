"""Run predefined queries in Spark, and their SQL definitions in DuckDB, against a directory of exports."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cellmart.queries.definitions import load_definition
from tests.support.compare import collect_rows
from tests.support.rows import Row

Query = Callable[[SparkSession, str], DataFrame]

# Queries on small tables spend most of their time waiting between tiny jobs, so several can share the cores.
_MAX_CONCURRENT_QUERIES = 5


class ExportFolder:
    """Runs each Spark query at most once and caches the result across tests."""

    def __init__(self, spark: SparkSession, path: Path):
        self.path = str(path)
        self.spark = spark
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
        self._results: dict[Query, Future[list[Row]]] = {}
        self._duckdb = duckdb.connect()
        self._duckdb.sql("SET TimeZone = 'UTC'")
        for file in path.glob("*.parquet"):
            self._duckdb.sql(f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')")

    def start(self, query: Query) -> Future[list[Row]]:
        """Submit a query in the background, unless already submitted, and return its future."""
        if query not in self._results:
            self._results[query] = self._pool.submit(
                lambda: collect_rows(query(self.spark, self.path))
            )
        return self._results[query]

    def result(self, query: Query) -> list[Row]:
        """Wait for a Spark query and return its rows."""
        return self.start(query).result()

    def sql(self, statement: str) -> list[Row]:
        """Run a SQL statement against the exports in DuckDB and return its rows."""
        relation = self._duckdb.sql(statement)
        columns = relation.columns
        return [dict(zip(columns, row, strict=True)) for row in relation.fetchall()]

    def defined(self, name: str) -> list[Row]:
        """Run one of the library's SQL definitions in DuckDB and return its rows."""
        return self.sql(load_definition(name))

    def close(self) -> None:
        """Cancel pending queries, wait for running ones and close the DuckDB connection."""
        self._pool.shutdown(cancel_futures=True)
        self._duckdb.close()
