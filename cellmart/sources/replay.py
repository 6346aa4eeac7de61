"""Replay a stored feed as a stream to backfill the streaming tables or test a change."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmart.session import work_folder
from cellmart.sources.feeds import Feed
from cellmart.sources.folders import Folder


class StreamReplay:
    """Splits rows into roughly equal batches by the numeric ``arrival_order`` column and replays them in order.

    Each batch is a directory published with a single rename, so it can be of any size.
    """

    def __init__(
        self, feed: Feed, rows: DataFrame, arrival_order: Column, num_batches: int = 3
    ):
        spark = rows.sparkSession
        self._folder = Folder(spark, work_folder(spark, "replay"))
        quantiles = [step / num_batches for step in range(1, num_batches + 1)]
        boundaries = (
            rows.agg(F.percentile_approx(arrival_order, quantiles)).first()[0] or []
        )
        batch_index = sum(
            ((arrival_order > boundary).cast("int") for boundary in boundaries[:-1]),
            F.lit(0),
        )
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            f"{self._folder.path}/pending"
        )
        self._folder.make("inbox")
        self._deliveries = num_batches
        self.stream: DataFrame = feed.watch_parquet(spark, f"{self._folder.path}/inbox")

    def deliver(self) -> Iterator[int]:
        """Move one batch per iteration into the stream's input directory and yield its index."""
        for batch_index in range(self._deliveries):
            pending_dir = f"pending/delivery={batch_index}"
            if self._folder.exists(pending_dir):
                if not self._folder.move(pending_dir, f"inbox/{batch_index}"):
                    raise OSError(f"could not land {self._folder.path}/{pending_dir}")
                yield batch_index

    def play(self, *queries: StreamingQuery) -> None:
        """Replay all batches, waiting for the streaming queries to process each one, then stop the queries."""
        try:
            for _ in self.deliver():
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
