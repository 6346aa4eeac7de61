"""Incremental aggregates kept in a table instead of Spark's state store, so any key can be updated at any time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmart.jobs.incremental import get_partition_values, build_change_metadata
from cellmart.sources.table import Snapshot, Table

_EVENTS_VERSION_PROPERTY = "events_version"


@dataclass(frozen=True)
class IncrementalAggregate:
    """Defines an aggregate table with one row per ``key``. The first key column is the hourly partition column.

    ``of_events`` aggregates a batch of events. ``sums`` and ``maxima`` are the columns merged across batches
    by sum and max, and ``finish`` adds derived metrics such as means and rates.
    """

    key: tuple[str, ...]
    of_events: Callable[[DataFrame], DataFrame]
    sums: tuple[str, ...]
    maxima: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]

    def schema(self, events: DataFrame) -> StructType:
        """Return the schema of the aggregate table."""
        return self.finish(self.of_events(events)).schema

    def count_new_events(self, aggregate_table: Table, events_table: Table) -> None:
        """Merge every unprocessed append to ``events_table``, including any left over from an interrupted run."""
        last_processed_version = aggregate_table.snapshot().notes.get(
            _EVENTS_VERSION_PROPERTY, 0
        )
        for snapshot in map(
            events_table.snapshot, events_table.versions()[last_processed_version + 1 :]
        ):
            if snapshot.operation == "APPEND" and snapshot.rows_written:
                self._add(aggregate_table, snapshot)

    def _add(self, aggregate_table: Table, append_snapshot: Snapshot) -> None:
        """Merge the aggregates of one append into the table, rewriting only the affected hourly partitions."""
        current = aggregate_table.snapshot()
        increments_df = self.of_events(append_snapshot.added().rows())
        hours = get_partition_values(increments_df, self.key[0])
        affected_partitions = current.restrict(self.key[0], hours)
        union_df = (
            affected_partitions.rows()
            .select(increments_df.columns)
            .unionByName(increments_df)
        )
        merged_df = union_df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.sums),
            *(F.max(name).alias(name) for name in self.maxima),
        )
        properties = {
            _EVENTS_VERSION_PROPERTY: append_snapshot.version,
            **build_change_metadata(current, hours),
        }
        aggregate_table.write(
            self.finish(merged_df),
            "MERGE",
            instead_of=affected_partitions.folders,
            notes=properties,
        )
