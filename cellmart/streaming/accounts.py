"""Merge a stream of account changes into the silver customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmart.jobs import customers
from cellmart.jobs.tables import CUSTOMERS
from cellmart.sources.warehouse import Warehouse
from cellmart.streaming import start_foreach_batch

# Every merge rewrites the whole table, so use a longer trigger interval than the event streams do.
MERGE_TRIGGER_INTERVAL = "10 minutes"


def start(
    warehouse: Warehouse, updates: DataFrame, every: str | None = MERGE_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Merge each micro-batch of updates as one version of the table.

    The merge ignores stale and already applied updates, so neither out-of-order arrival nor
    a batch replayed after a restart changes the result.
    """
    table = warehouse.table(CUSTOMERS.silver)
    table.add_column(
        customers.LAST_UPDATE,
        customers.UPDATE_ORDER,
        "The last account change that the row took",
    )
    return start_foreach_batch(
        updates,
        warehouse,
        table.spec,
        lambda batch_df, _: customers.merge(table, batch_df),
        every,
    )
