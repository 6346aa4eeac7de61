"""Tests for embedding near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellmart.llm.similar_vectors import find_similar_vectors
from tests.llm.made_up import find_connected_components, table, with_conflicting_columns
from tests.support.compare import collect_sorted_values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def brute_force_dedup(vectors, threshold):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def random_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(("length", "threshold"), [(64, 0.9), (21, 0.99)])
def test_every_similar_pair_is_found_and_counted_once(spark, length, threshold):
    rng = np.random.default_rng(length)
    base_vectors = list(rng.normal(size=(400, length)))
    borderline = [
        random_vector_at_cosine(rng, vector, threshold + rng.choice([-1e-7, 1e-7]))
        for vector in base_vectors[:200]
    ]
    cluster = [
        random_vector_at_cosine(rng, base_vectors[-1], math.sqrt(threshold))
        * rng.uniform(0.1, 9)
        for _ in range(400)
    ]
    chain = [base_vectors[-2]]
    for _ in range(30):
        chain.append(random_vector_at_cosine(rng, chain[-1], threshold + 1e-3))
    vectors = rng.permutation(
        [*base_vectors, *borderline, *cluster, *chain, *[cluster[0]] * 100]
    )

    embeddings_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = find_similar_vectors(embeddings_df, threshold, vectors_per_piece=150)
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        vectors, threshold
    )


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, 0.0]),
    ]
    rows += [
        (22, [1e300, 1e299]),
        (23, [1e-300, 0.0]),
        (24, [-1.0, 0.0]),
        (25, [1.0, 0.0, 0.0]),
        (26, [2.0]),
    ]
    result_df = find_similar_vectors(
        with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
    )
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == [
        *((vec_id, 0, vec_id, True) for vec_id in [None, *range(12)]),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22, 23)),
        *((vec_id, 0, vec_id, True) for vec_id in (24, 25, 26)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_values(
            find_similar_vectors(table(spark, [], VECTOR_SCHEMA)), *RESULT_COLUMNS
        )
        == []
    )
