"""Status, row count and throughput metrics for running or stopped streaming queries."""

from __future__ import annotations

import itertools
import math
import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent, StreamingQueryProgress

from cellmart.functions import alias_columns
from cellmart.operators.joins import union_all
from cellmart.sources.table import TableSpec
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import hops


class _StreamMetrics:
    """Metrics accumulated from one query's progress reports."""

    def __init__(self, stream: StreamingQuery):
        self.stream = stream
        self.input_rows = self.batches = 0
        self.input_rate = self.processing_rate = 0.0
        self._run_id = str(stream.runId)
        self._last_batch = -1

    def take(self, progress: StreamingQueryProgress) -> None:
        """Record a progress report, ignoring duplicates and other query runs. Reports must arrive in order."""
        # An idle report carries the id of the next batch, so only count reports with input rows.
        if (
            str(progress.runId) == self._run_id
            and progress.numInputRows
            and progress.batchId > self._last_batch
        ):
            self._last_batch = progress.batchId
            self.batches += 1
            self.input_rows += progress.numInputRows
            self.input_rate = _finite_rate_or_zero(progress.inputRowsPerSecond)
            self.processing_rate = _finite_rate_or_zero(progress.processedRowsPerSecond)


def _finite_rate_or_zero(rate: float | None) -> float:
    return rate if rate and math.isfinite(rate) else 0.0


class Progress(StreamingQueryListener):
    """Accumulates progress metrics for the bronze and silver queries, regardless of how often it is polled.

    Enter its ``with`` block before starting the queries, then pass them to :meth:`watch`.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._meters: dict[TableSpec, _StreamMetrics] = {}
        self._early_reports: list[StreamingQueryProgress] = []
        self._counting = threading.Lock()

    def __enter__(self) -> Progress:
        self._warehouse.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self._warehouse.spark.streams.removeListener(self)

    def onQueryStarted(self, event: object) -> None:
        """Ignore start events, which do not affect the metrics."""

    def onQueryTerminated(self, event: object) -> None:
        """Ignore termination events, which do not affect the metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Record a batch's progress, or buffer it if :meth:`watch` has not been called yet."""
        with self._counting:
            if not self._meters:
                self._early_reports.append(event.progress)
            for metrics in self._meters.values():
                metrics.take(event.progress)

    def watch(self, streams: hops.MedallionStreams) -> hops.MedallionStreams:
        """Start tracking the given queries and apply any buffered progress reports."""
        with self._counting:
            self._meters = {
                hops.BRONZE_EVENTS: _StreamMetrics(streams.bronze),
                hops.SILVER_EVENTS: _StreamMetrics(streams.silver),
            }
            for metrics, progress in itertools.product(
                self._meters.values(), self._early_reports
            ):
                metrics.take(progress)
            self._early_reports.clear()
        return streams

    def report(self) -> DataFrame:
        """Return input and stored row counts, status, batch count and latest rates per query, running or stopped."""
        with self._counting:
            # Listener events are asynchronous, so the latest reports may not have been delivered yet.
            for metrics in self._meters.values():
                for progress in metrics.stream.recentProgress:
                    metrics.take(progress)
        return union_all(
            hops.read(self._warehouse, spec).agg(
                *alias_columns(
                    hop=F.lit(spec.layer),
                    input_rows=F.lit(metrics.input_rows).cast("long"),
                    stored_rows=F.count("*"),
                    is_active=F.lit(metrics.stream.isActive),
                    batches=F.lit(metrics.batches).cast("long"),
                    input_rows_per_second=F.lit(metrics.input_rate),
                    processed_rows_per_second=F.lit(metrics.processing_rate),
                    status_message=F.lit(metrics.stream.status["message"]),
                )
            )
            for spec, metrics in self._meters.items()
        )
