"""Tests for sharding: the largest differencing method, balancing of skewed groups, slots, and output files."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from cellmart.llm.sharding import (
    assign_shards,
    largest_differencing,
    with_shards,
    write_shards,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, group_rows, collect_rows


def compute_shard_loads(sizes, loads):
    loads = list(loads)
    for size, shard in zip(
        sizes, largest_differencing(sizes, tuple(loads)), strict=True
    ):
        loads[shard] += size
    return loads


def shard_sizes(rows):
    return sorted(
        sum(row["size"] for row in shard_rows)
        for shard_rows in group_rows(rows, "shard").values()
    )


def test_largest_differencing_matches_textbook_partitions():
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([5, 5, 5, 4, 4, 3, 3, 1], [0, 0, 0])) == [
        9,
        10,
        11,
    ]
    assert compute_shard_loads([4, 3, 3], [10, 0]) == [10, 10]


@given(st.lists(st.integers(1, 1000), max_size=60), st.integers(1, 7))
def test_shard_imbalance_is_bounded_by_largest_item(sizes, num_shards):
    loads = compute_shard_loads(sizes, [0] * num_shards)
    assert max(loads) - min(loads) <= max(sizes, default=0)


def test_assignment_balances_skewed_groups_and_is_deterministic(spark):
    rng = random.Random(1)
    texts = (
        [f"{n:04d}" + "x" * rng.randrange(400) for n in range(3000)]
        + ["hot" * 20] * 1500
        + ["y" * 70_000]
    )
    documents_df = table(spark, enumerate(texts))
    rows = collect_rows(assign_shards(documents_df, 5, groups_per_task=300))

    sizes = shard_sizes(rows)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 40
    assert (
        len({row["shard"] for row in rows if texts[row["doc_id"]] == "hot" * 20}) == 1
    )
    for shard_rows in group_rows(rows, "shard").values():
        assert [
            row["slot"] for row in sorted(shard_rows, key=lambda row: row["doc_id"])
        ] == list(range(len(shard_rows)))
    assert_same_rows(
        collect_rows(
            assign_shards(documents_df.repartition(7), 5, groups_per_task=300)
        ),
        rows,
    )


def test_edge_case_and_duplicate_rows_round_trip_through_parquet(spark, tmp_path):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, "again"),
        (21, "again"),
        (None, "a"),
        (None, "b"),
    ]
    input_rows.append((22, "outweighs a shard " * 100_000))
    sharded_df = with_shards(with_conflicting_columns(table(spark, input_rows)), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))

    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row | {"shard": shard}
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += rows
    assert Counter((row["doc_id"], row["text"]) for row in written_rows) == Counter(
        input_rows
    )
    assert all(
        len({row["shard"] for row in group}) == 1
        for group in group_rows(written_rows, "text").values()
    )
    assert shard_sizes(written_rows)[-1] == 1_800_001
    for row in written_rows:
        text_bytes = (row["text"] or "").encode()
        assert (row["size"], row["group"]) == (len(text_bytes) + 1, "mine")
        assert row["text_crc32"] == (
            None if row["text"] is None else zlib.crc32(text_bytes)
        )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(assign_shards(table(spark, []), 16)) == []
