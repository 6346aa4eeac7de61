"""Size-balanced sharding of indivisible groups using the Karmarkar-Karp largest differencing method.

Groups are hashed into buckets that fit in one task, and each bucket is partitioned independently. The few
groups too heavy to balance within a bucket are assigned first, using the same method. Each bucket then
starts from its proportional share of the resulting shard loads, so the buckets jointly offset the skew.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.operators.joins import salted_join, unique_column_name
from cellmart.operators.ranking import with_row_number
from cellmart.session import materialize, scratch_space

PLACEMENT_COLUMNS = ("size", "text_crc32", "shard", "slot")

# A group is heavy if its size exceeds this fraction of one bucket's contribution to one shard.
_HEAVY_SHARE = 1 / 4


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the shard index of each item, given the shards' existing ``loads``.

    Each item starts as its own partial partition, and the loads form one more. The two partial partitions with
    the largest spread are merged, pairing the largest subset of one with the smallest of the other, until one remains.
    """
    # A subset is a (size, highest member index) tuple. Items are indexed from 0, followed by the shards.
    num_items, no_member = len(sizes), -1
    empty_subsets = [(0, no_member)] * (len(loads) - 1)
    partitions = [[*empty_subsets, (size, item)] for item, size in enumerate(sizes)]
    partitions.append(
        sorted((load, num_items + shard) for shard, load in enumerate(loads))
    )
    spread_heap = [(subsets[0][0] - subsets[-1][0], subsets) for subsets in partitions]
    heapq.heapify(spread_heap)

    parents = list(range(num_items + len(loads)))
    while len(spread_heap) > 1:
        (_, left), (_, right) = heapq.heappop(spread_heap), heapq.heappop(spread_heap)
        subsets = []
        for (left_size, left_root), (right_size, right_root) in zip(
            left, reversed(right), strict=True
        ):
            child, root = (
                (left_root, right_root)
                if left_root < right_root
                else (right_root, left_root)
            )
            if child != no_member:
                parents[child] = root
            subsets.append((left_size + right_size, root))
        subsets.sort()
        heapq.heappush(spread_heap, (subsets[0][0] - subsets[-1][0], subsets))

    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return [root - num_items for root in parents[:num_items]]


def _checksum(text_column: str) -> Column:
    return F.crc32(F.col(text_column).cast("binary"))


def _sum_by_shard(df: DataFrame, value: Column, num_shards: int) -> np.ndarray:
    sums = dict(df.groupBy("shard").agg(F.sum(value)).collect())
    return np.array([sums.get(shard, 0) for shard in range(num_shards)])


def _place_groups(
    groups: DataFrame, num_shards: int, groups_per_task: int
) -> DataFrame:
    """Assign a ``shard`` to each (``group``, ``size``) row."""
    num_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    num_buckets = max(1, math.ceil(num_groups / groups_per_task))
    heavy_assignments, loads = None, np.zeros(num_shards)
    if num_buckets > 1:
        is_heavy = F.col("size") > _HEAVY_SHARE * total_size / num_buckets / num_shards
        heavy_assignments = _place_groups(
            groups.filter(is_heavy), num_shards, groups_per_task
        )
        loads = _sum_by_shard(heavy_assignments, F.col("size"), num_shards)
        groups, total_size = groups.filter(~is_heavy), total_size - loads.sum()

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", "size"]).sort_by("group")
        sizes = bucket["size"].to_pylist()
        shard_ids = largest_differencing(
            sizes, (loads * (sum(sizes) / total_size)).tolist()
        )
        return bucket.append_column("shard", pa.array(shard_ids, pa.int32()))

    bucketed = groups.withColumn("bucket", F.pmod("group", num_buckets)).groupBy(
        "bucket"
    )
    assignments = materialize(
        bucketed.applyInArrow(partition_bucket, "group long, size long, shard int"),
        "placed-groups",
    )
    return (
        assignments
        if heavy_assignments is None
        else assignments.unionByName(heavy_assignments)
    )


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    groups_per_task: int = 8192,
) -> DataFrame:
    """Return the id, ``size``, ``text_crc32``, zero-based ``shard`` and ``slot`` of each input row.

    ``size`` is the text's UTF-8 byte length plus 1; null text has size 1 and a null checksum. Identical texts,
    including nulls, share a shard, even if they or a single very long text exceed the target shard size.
    ``slot`` is the zero-based row number within a shard, ordered by id with nulls first; duplicate rows each
    get their own slot. Size ties are broken by a hash of the text, so the result is deterministic. Other
    columns are ignored, and empty input gives empty output. The text itself is never shuffled.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # This minimum bucket size ensures that at most half of any set of groups is heavy.
    groups_per_task = max(groups_per_task, math.ceil(4 * num_shards / _HEAVY_SHARE))
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    # Hash collisions are harmless: the colliding texts just share a shard.
    columns = alias_columns(
        id=id_column,
        size=size,
        text_crc32=_checksum(text_column),
        group=F.xxhash64(text_column),
    )

    with scratch_space(documents.sparkSession) as persist_result:
        rows = materialize(documents.select(*columns), "sizes")
        groups = materialize(
            rows.groupBy("group").agg(
                *alias_columns(size=F.sum("size"), count=F.count("*"))
            ),
            "groups",
        )
        group_shards = _place_groups(
            groups.drop("count"), num_shards, groups_per_task
        ).drop("size")
        assignments = materialize(
            salted_join(rows, group_shards, "group", "id", counts=groups).drop("group"),
            "placed",
        )

        row_counts = _sum_by_shard(assignments, F.lit(1), num_shards)
        first_rank = F.lit((np.cumsum(row_counts) - row_counts + 1).tolist())[
            F.col("shard")
        ]
        ranked = with_row_number(
            assignments, ["shard", "id", "text_crc32", "size"], "rank"
        )
        with_slots = ranked.withColumn("slot", F.col("rank") - first_rank)
        return persist_result(
            with_slots.select(F.col("id").alias(id_column), *PLACEMENT_COLUMNS),
            "shards",
        )


def with_shards(
    documents: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the columns from :func:`assign_shards` to the documents, replacing any with the same names.

    Rows with the same id and text are assumed to be exact duplicates.
    """
    # A struct key makes the join null-safe and lets it reuse the deduplication shuffle.
    join_key = unique_column_name("key", documents)
    key_struct = F.struct(*alias_columns(id=id_column, checksum="text_crc32"))
    assignments = assign_shards(documents, num_shards, id_column, text_column).select(
        key_struct.alias(join_key), *PLACEMENT_COLUMNS
    )
    keyed = (
        documents.withColumn("text_crc32", _checksum(text_column))
        .withColumn(join_key, key_struct)
        .drop(*PLACEMENT_COLUMNS)
    )
    return keyed.dropDuplicates([join_key]).join(assignments, join_key).drop(join_key)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write ``shard=<n>`` partitions to a new folder. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
