"""Pairwise comparison of row groups within tasks, for groups of any size.

Each group is split into chunks that fit in a task, and a tile pairs a chunk of one group with a chunk of
another. Row pairs are generated only within a tile and are never materialized as rows: a tile emits only
the edges needed to preserve the connected components it found.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.operators.joins import salted_join
from cellmart.session import materialize, get_shuffle_partitions

_TILE_KEY = ["left", "left_piece", "right", "right_piece"]


@dataclass(frozen=True)
class Tile:
    """A batch in which each of the first ``lefts`` rows is compared with all later rows from ``first_right`` on."""

    rows: pa.Table
    lefts: int
    first_right: int


class SpanningForest:
    """A spanning forest over a tile's rows, keeping only the edges that merge two components."""

    def __init__(self, size: int):
        self.trees = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def link(self, row: int, neighbors: np.ndarray) -> None:
        """Connect a row to all of the given neighbors."""
        unconnected = neighbors[self.trees[neighbors] != self.trees[row]]
        if len(unconnected):
            tree_ids, first_indices = np.unique(
                self.trees[unconnected], return_index=True
            )
            self.links.extend(
                (row, neighbor) for neighbor in unconnected[first_indices]
            )
            self.trees[np.isin(self.trees, tree_ids)] = self.trees[row]

    def ends(self) -> np.ndarray:
        """Return the source and destination row indices of the edges as a 2 x n array."""
        return np.array(self.links, np.int64).reshape(-1, 2).T


def compare_groups(
    members: DataFrame,
    meetings: DataFrame,
    compare: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover every row pair of the given group pairs exactly once.

    ``members`` has ``group``, ``id``, ``load`` (the row's size as a fraction of one chunk) and any columns
    ``compare`` needs. ``meetings`` has distinct group pairs, ``left`` and ``right``; self-pairs are allowed.
    """
    num_chunks = F.least(F.ceil(F.sum("load")), F.count("*"))
    sizes = materialize(
        members.groupBy("group").agg(
            *alias_columns(pieces=num_chunks, count=F.count("*"))
        ),
        "group-sizes",
    )
    chunked = salted_join(
        members.drop("load"), sizes.drop("count"), "group", "id", counts=sizes
    )
    chunked = chunked.withColumn("piece", F.pmod(F.xxhash64("id"), "pieces")).drop(
        "pieces"
    )

    tiles = meetings
    nonempty_chunks = materialize(chunked.select("group", "piece").distinct(), "pieces")
    for side in ("left", "right"):
        tiles = tiles.join(nonempty_chunks.toDF(side, f"{side}_piece"), side)
    tiles = tiles.filter(
        (F.col("left") != F.col("right"))
        | (F.col("left_piece") <= F.col("right_piece"))
    )
    left, right = (
        F.struct(*alias_columns(group=side, piece=f"{side}_piece"))
        for side in ("left", "right")
    )
    sides = F.posexplode(F.array_distinct(F.array(left, right))).alias("side", "seat")
    tile_id = F.unhex(F.md5(F.to_json(F.struct(*_TILE_KEY))))
    assignments = tiles.select(
        *alias_columns(tile=tile_id, alone=left == right), sides
    ).select("tile", "alone", "side", "seat.*")

    def compare_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("side", "ascending"), ("id", "ascending")]
        ).combine_chunks()
        left_count = len(rows) - pc.sum(rows["side"]).as_py()
        return compare(
            Tile(rows, left_count, 0 if rows["alone"][0].as_py() else left_count)
        )

    tiled = chunked.join(materialize(assignments, "seats"), ["group", "piece"]).drop(
        "piece"
    )
    # Use an explicit partition count: tiles are small but compute-heavy, and Spark would coalesce them by byte size.
    return (
        tiled.repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(compare_tile, schema)
    )
