"""Clustering of near-duplicate embeddings using a subspace pigeonhole similarity join.

For unit vectors, a cosine threshold is equivalent to a bound on squared distance. Once the vectors are rotated
and split into blocks, a matching pair must be within a proportional share of that bound in at least one block.
Each block is therefore range-joined on a grid: a vector is assigned to one home cell and probes the
neighbouring cells in range. Candidates are verified on the full vectors, and each link is counted only in the
first block that finds it. There are no false negatives.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.llm.tiles import SpanningForest, Tile, compare_groups
from cellmart.operators.components import connected_components
from cellmart.operators.joins import salted_join
from cellmart.session import materialize, scratch_space

# Rotated unit vectors are scaled to this norm and quantized to integers. Their squared distances then stay
# below 2**24, where float32 is exact, so all tasks agree on which block finds a pair first.
_LENGTH = 1024

# A cell id packs up to 8 coordinates at 7 bits each, which determines the minimum cell width.
_CELL_BITS = 7
_MOST_GRID_AXES = 8
_LEAST_CELL_WIDTH = _LENGTH // 32

_ROWS_PER_BATCH = 128
_COMPONENTS_PER_CHUNK = 1 << 20


def _as_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert vectors of the same dimension to a float64 matrix and its row norms.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    # cumsum keeps the summation order fixed regardless of the matrix shape.
    return matrix, np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1])


@dataclass(frozen=True)
class _Subspaces:
    threshold: float
    blocks: int
    grid_axes: int

    def _split(
        self, matrix: np.ndarray, norms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield each block of the rotated vectors with its share of the squared distance bound.

        The rotation is a Walsh-Hadamard transform applied after seeded random sign flips.
        """
        num_vectors, dim = matrix.shape
        padded_dim = 1 << (max(dim, self.blocks) - 1).bit_length()
        points = np.zeros((num_vectors, padded_dim))
        points[:, :dim] = (
            matrix / norms[:, None] * np.random.RandomState(0).choice([-1, 1], dim)
        )
        for step in range(padded_dim.bit_length() - 1):
            low, high = np.moveaxis(points.reshape(num_vectors, -1, 2, 1 << step), 2, 0)
            low[:], high[:] = low + high, low - high
        points = np.rint(points * (_LENGTH / math.sqrt(padded_dim))).astype(np.float32)
        # Allow for quantization error, which moves two points apart by at most 1 along each axis.
        max_sq_distance = (
            _LENGTH * math.sqrt(2 - 2 * self.threshold) + math.sqrt(padded_dim) + 1e-3
        ) ** 2
        for block in np.array_split(points, self.blocks, axis=1):
            yield block, math.floor(max_sq_distance * block.shape[1] / padded_dim)

    def _cells(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of row index, block index, cell id and probe flag. Cells probe only cells with lower ids."""
        for block_index, (block, max_sq_distance) in enumerate(
            self._split(*_as_matrix(vectors))
        ):
            # At this cell width, only the nearer neighbour along each axis can be in range.
            cell_width = max(2 * math.isqrt(max_sq_distance) + 2, _LEAST_CELL_WIDTH)
            home_coords, offsets = np.divmod(
                block[:, : self.grid_axes].astype(np.int64), cell_width
            )
            directions = np.where(2 * offsets < cell_width, -1, 1)
            sq_gaps = np.where(directions < 0, offsets + 1, cell_width - offsets) ** 2
            home_cell = _cell_number(home_coords)
            for axis_mask in map(
                np.array, itertools.product((0, 1), repeat=home_coords.shape[1])
            ):
                cell = _cell_number(home_coords + directions * axis_mask)
                rows = np.flatnonzero(
                    (sq_gaps @ axis_mask <= max_sq_distance) & (cell <= home_cell)
                )
                yield rows, np.full(len(rows), block_index, np.int32), cell[
                    rows
                ], np.full(len(rows), axis_mask.any())

    def places(self, vectors: pa.Array) -> pa.Array:
        """Return the home cells and probed cells of each vector."""
        dims = pc.list_value_length(vectors).to_numpy()
        batches = []
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            batches += [
                (indices[rows], *fields)
                for rows, *fields in self._cells(vectors.take(indices))
            ]
        rows, *fields = map(np.concatenate, zip(*batches, strict=True))
        cells = pa.StructArray.from_arrays(fields, ["block", "cell", "visiting"]).take(
            np.argsort(rows, kind="stable")
        )
        return pa.ListArray.from_arrays(np.cumsum([0, *np.bincount(rows)]), cells)

    def links(self, tile: Tile) -> pa.Table:
        """Return a tile's partial ``links`` counts per vector, followed by its (``id``, ``other``) spanning edges."""
        matrix, norms = _as_matrix(tile.rows["vector"].combine_chunks())
        blocks = itertools.islice(
            self._split(matrix, norms), tile.rows["group"][0]["block"].as_py() + 1
        )
        *earlier_blocks, current_block = (_RangeTest(*block) for block in blocks)
        copy_counts = tile.rows["copies"].to_numpy()
        forest = SpanningForest(len(matrix))
        link_counts = np.zeros(len(matrix), np.int64)

        for start in range(0, tile.lefts, _ROWS_PER_BATCH):
            rows = np.arange(start, min(start + _ROWS_PER_BATCH, tile.lefts))
            first_col = max(start + 1, tile.first_right)
            pair_mask, cols = _drop_unpaired_columns(
                current_block.within(rows, slice(first_col, None)),
                np.arange(first_col, len(matrix)),
            )
            cosines = matrix[rows] @ matrix[cols].T / np.outer(norms[rows], norms[cols])
            pair_mask, cols = _drop_unpaired_columns(
                pair_mask & (cosines >= self.threshold) & (rows[:, None] < cols), cols
            )
            for block in earlier_blocks:
                pair_mask, cols = _drop_unpaired_columns(
                    pair_mask & ~block.within(rows, cols), cols
                )
            link_counts[rows] += pair_mask @ copy_counts[cols]
            link_counts[cols] += copy_counts[rows] @ pair_mask
            for row in np.flatnonzero(pair_mask.any(axis=1)):
                forest.link(rows[row], cols[pair_mask[row]])

        ids, linked, (src, dst) = (
            tile.rows["id"],
            np.flatnonzero(link_counts),
            forest.ends(),
        )
        links = np.concatenate([link_counts[linked], np.zeros_like(src)])
        return pa.table(
            {
                "id": ids.take(np.r_[linked, src]),
                "other": ids.take(np.r_[linked, dst]),
                "links": links,
            }
        )


class _RangeTest:
    """Tests which pairs of points in a block are within a squared distance bound, using one matrix product."""

    def __init__(self, points: np.ndarray, max_sq_distance: int):
        sq_norms = np.sum(points * points, axis=1, keepdims=True)
        self._left = np.hstack([-2 * points, sq_norms, np.ones_like(sq_norms)])
        self._right = np.hstack([points, np.ones_like(sq_norms), sq_norms])
        self._budget = max_sq_distance

    def within(self, rows: np.ndarray, cols: np.ndarray | slice) -> np.ndarray:
        """Return a boolean ``rows`` by ``cols`` matrix that marks the pairs within the bound."""
        return self._left[rows] @ self._right[cols].T <= self._budget


def _drop_unpaired_columns(
    pair_mask: np.ndarray, cols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop columns with no matching pair from both the mask and its column indices."""
    has_pair = pair_mask.any(axis=0)
    return pair_mask[:, has_pair], cols[has_pair]


def _cell_number(coords: np.ndarray) -> np.ndarray:
    """Pack zigzag-encoded coordinates into cell ids, so that sparse outer cells probe the dense inner ones."""
    zigzag = np.where(coords < 0, -2 * coords - 1, 2 * coords)
    return zigzag @ (1 << _CELL_BITS * np.arange(coords.shape[1]))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _range_join(
    unique_vectors: DataFrame, subspaces: _Subspaces, vectors_per_piece: int
) -> DataFrame:
    @F.arrow_udf("array<struct<block: int, cell: long, visiting: boolean>>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return subspaces.places(vectors)

    with_cells = materialize(
        unique_vectors.withColumns(
            {"places": assign_cells("vector"), "length": F.size("vector")}
        ),
        "places",
    )
    members = with_cells.select(
        "id", "copies", "vector", "length", F.explode("places").alias("group")
    )
    group = F.col("group").withField("length", F.col("length"))
    load = F.greatest(
        F.lit(1 / vectors_per_piece), F.col("length") / _COMPONENTS_PER_CHUNK
    )
    members = members.withColumns({"group": group, "load": load}).drop("length")
    home_group = F.col("group").withField("visiting", F.lit(False))
    group_pairs = (
        members.select("group")
        .distinct()
        .select(*alias_columns(left=home_group, right="group"))
    )
    id_type = unique_vectors.schema["id"].dataType.simpleString()
    return compare_groups(
        members,
        group_pairs,
        subspaces.links,
        f"id {id_type}, other {id_type}, links long",
    )


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    num_blocks: int = 8,
    vectors_per_piece: int = 16384,
) -> DataFrame:
    """Cluster similar vectors and return the id, ``n_links``, ``component_id`` and ``kept`` flag of each input row.

    Vectors of the same dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. ``n_links`` counts the other directly linked ids, including those of identical vectors.
    ``component_id`` is the minimum id in the connected component, and that vector is marked ``kept``. A row has
    no links and is kept if its id is null, or its vector is null, empty, zero or has a null or non-finite
    element. Rows with the same id are assumed to be exact duplicates and get the same result. Other columns
    are ignored, and empty input gives empty output.

    A task holds twice ``vectors_per_piece`` vectors at a time, or fewer if they are high-dimensional.
    """
    if not -1 <= threshold <= 1 or num_blocks < 1:
        raise ValueError("threshold must be a cosine, and blocks positive")
    rows = embeddings.select(*alias_columns(id=id_column, vector=vector_column))
    fingerprint = F.struct(
        *alias_columns(high=F.xxhash64("vector"), low=F.xxhash64(F.lit(1), "vector"))
    )
    rows = rows.withColumn(
        "fingerprint",
        F.when(F.isnotnull("id") & _is_finite_nonzero(F.col("vector")), fingerprint),
    )
    dedup_aggs = alias_columns(
        id=F.min("id"), copies=F.count_distinct("id"), vector=F.first("vector")
    )

    with scratch_space(embeddings.sparkSession) as persist_result:
        unique_vectors = materialize(
            rows.filter(F.isnotnull("fingerprint"))
            .groupBy("fingerprint")
            .agg(*dedup_aggs),
            "vectors",
        )
        # Each extra grid axis at least halves the cell size, but replicates each vector to more cells.
        grid_axes = min(
            1 + math.ceil(math.log2(1 + unique_vectors.count() / vectors_per_piece)),
            _MOST_GRID_AXES,
        )
        subspaces = _Subspaces(threshold, num_blocks, grid_axes)
        matches = materialize(
            _range_join(
                unique_vectors.drop("fingerprint"), subspaces, vectors_per_piece
            ),
            "found",
        )

        components = connected_components(
            matches.select("id", "other")
        ).withColumnRenamed("node", "id")
        with_link_counts = unique_vectors.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        total_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        label_columns = alias_columns(
            links=total_links, component=F.coalesce("component", "id")
        )
        labels = with_link_counts.join(components, "id", "left").select(
            "fingerprint", *label_columns
        )

        rows = salted_join(
            materialize(rows.drop("vector"), "fingerprints"),
            labels,
            "fingerprint",
            "id",
        )
        component = F.coalesce("component", "id")
        output_columns = alias_columns(
            n_links=F.coalesce("links", F.lit(0)), component_id=component
        )
        is_canonical = component.eqNullSafe(F.col("id")).alias("kept")
        return persist_result(
            rows.select(F.col("id").alias(id_column), *output_columns, is_canonical),
            "similar-vectors",
        )
