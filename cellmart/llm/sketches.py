"""Shingle sets and bottom-k sketches for the task-local stage of near-duplicate detection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from cellmart.llm.blocks import as_bytes
from cellmart.llm.tiles import SpanningForest, Tile
from cellmart.llm.words import WHITE_SPACE, hash_ngrams, split_words

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, sketch array<long>, least_overlap int"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two shingle sets are linked if their Jaccard similarity, as a percentage, is at least ``percent``. Shingles
    are represented by 64-bit hashes, and a sketch holds the ``sketch_size`` smallest hashes of a set. The sketch
    filter's false negative rate is below ``miss_chance`` at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )
        if self.least_agreement() < 1:
            raise ValueError(
                "sketch_size is too small for this percent and miss_chance"
            )

    def least_agreement(self) -> int:
        """Return a lower bound on the number of shared hashes in the sketch of a linked pair's union.

        The bound fails with a probability of at most ``miss_chance``.
        """
        n, p = self.sketch_size, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. A text shorter than a shingle is treated as one."""
        words = split_words(as_bytes(texts), WHITE_SPACE)
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words).view(np.int64)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            else:
                yield hash_ngrams(hashes[start:end], max(end - start, 1)).view(np.int64)

    def sketches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield each text's shingle count, fingerprint, sketch and the minimum sketch overlap required for a link."""
        min_agreement = self.least_agreement()
        for shingles in self.shingle_sets(texts):
            size = len(shingles)
            min_intersection = -(-size * self.percent // 100)
            max_difference = size * (100 - self.percent) // self.percent
            min_overlap = min(
                min_intersection, max(min_agreement, self.sketch_size - max_difference)
            )
            yield size, xxh3_128_digest(shingles), shingles[
                : self.sketch_size
            ], min_overlap

    def links(self, tile: Tile) -> pa.Table:
        """Find links in a tile by filtering candidates on set size and sketches, then verifying on the full sets.

        The rows of a ``connected`` group already share a component, so a link to any one of them is enough.
        """
        sets = _IndexedSets(
            list(self.shingle_sets(tile.rows["text"])), self.sketch_size
        )
        forest = SpanningForest(len(tile.rows))
        min_estimate = self.least_agreement() / self.sketch_size
        for start, end in ((0, tile.lefts), (tile.lefts, len(tile.rows))):
            if start < end and tile.rows["group"][start]["connected"].as_py():
                forest.trees[start:end] = start

        for row, size in enumerate(sets.sizes[: tile.lefts]):
            candidates = np.arange(max(row + 1, tile.first_right), len(tile.rows))
            sizes = sets.sizes[candidates]
            is_similar_size = 100 * np.minimum(
                sizes, size
            ) >= self.percent * np.maximum(sizes, size)
            candidates = candidates[
                is_similar_size & (forest.trees[candidates] != forest.trees[row])
            ]
            candidates = candidates[sets.estimates(row, candidates) >= min_estimate]
            if len(candidates):
                overlaps = sets.intersections(row, candidates)
                forest.link(
                    row,
                    candidates[
                        100 * overlaps
                        >= self.percent * (size + sets.sizes[candidates] - overlaps)
                    ],
                )
        return pa.table(
            [tile.rows["id"].take(endpoints) for endpoints in forest.ends()],
            ["one", "other"],
        )


class _IndexedSets:
    """Non-empty sets whose values are replaced by 1-based dense ranks so they can be used as array indices."""

    def __init__(self, sets: list[np.ndarray], sketch_size: int):
        self.sizes = np.array([len(values) for values in sets])
        unique_values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(codes + 1, np.cumsum(self.sizes)[:-1])
        self._sketch_size = sketch_size
        self._sketches = np.zeros((len(sets), sketch_size), np.int64)
        for sketch, values in zip(self._sketches, self._sets, strict=True):
            sketch[: len(values)] = values[:sketch_size]
        self._ranks = np.zeros(len(unique_values) + 1, np.int32)

    def _ranks_in(self, reference: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each value's 1-based rank in ``reference``, or 0 if it is absent."""
        self._ranks[reference] = np.arange(1, len(reference) + 1)
        ranks = self._ranks[values]
        self._ranks[reference] = 0
        return ranks

    def estimates(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities as the fraction of the union's sketch that is present in both sketches."""
        size = self._sketch_size
        ranks = self._ranks_in(self._sets[row][:size], self._sketches[candidates])
        cumulative_overlap = np.cumsum(ranks > 0, axis=1)
        rank_in_union = ranks + np.arange(1, size + 1) - cumulative_overlap
        union_sizes = (
            min(self.sizes[row], size)
            + np.minimum(self.sizes[candidates], size)
            - cumulative_overlap[:, -1]
        )
        return np.sum((ranks > 0) & (rank_in_union <= size), axis=1) / np.minimum(
            union_sizes, size
        )

    def intersections(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size between the set at ``row`` and each candidate set."""
        is_shared = (
            self._ranks_in(
                self._sets[row],
                np.concatenate([self._sets[index] for index in candidates]),
            )
            > 0
        )
        return np.add.reduceat(
            is_shared,
            np.cumsum(self.sizes[candidates]) - self.sizes[candidates],
            dtype=np.int64,
        )
