"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest

from cellmart.llm import near_duplicates
from cellmart.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from cellmart.llm.sketches import SimilarityConfig
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, length):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_dedup(texts, length):
    shingle_sets = [shingles(text, length) for text in texts]
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if (n_shared := len(a & b))
        and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)
    )
    component_ids = find_connected_components(range(len(texts)), edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in component_ids
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = random_words(rng, 1, vocabulary=20)[0]
    return words


def make_adversarial_corpus(length):
    rng, texts = random.Random(length), []
    for size in (4, 8, 40, 48, 52, 64, 200, 2000):
        # Pairs with Jaccard similarity exactly at and just below the 80% threshold.
        for extra in (0, 1):
            words = random_words(rng, size * 5 // 4 + length - 1 + extra)
            texts += [words, words[: size + length - 1]]
    base, passage, long_text = (random_words(rng, count) for count in (150, 100, 900))
    texts += [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(250)]
    texts += [passage + random_words(rng, rng.randrange(60)) for _ in range(100)]
    texts += [long_text[start : start + 200] for start in range(0, 700, 20)]
    texts += [random_words(rng, rng.randrange(12), vocabulary=2) for _ in range(100)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["a B\tc", "A b  c\n", "É b c", "é b c"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("length", [4, 5])
def test_near_duplicate_groups_match_brute_force(spark, length):
    texts = make_adversarial_corpus(length)
    result_df = find_near_duplicates(
        table(spark, enumerate(texts)), SimilarityConfig(length), texts_per_piece=25
    )
    assert collect_sorted_values(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        texts, length
    )


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_boilerplate(
    spark, monkeypatch
):
    rng, leaders_per_call = random.Random(0), []
    base = random_words(rng, 300)
    boilerplate = random_words(rng, 30)
    copies = [base + [f"copy{i}"] for i in range(1000)]
    unrelated = [boilerplate + random_words(rng, 300) for _ in range(1000)]
    shared_prefix = random_words(rng, 140)
    pair_bodies = [random_words(rng, 60) for _ in range(200)]
    paired_docs = [
        [*shared_prefix, *words, last_word]
        for words in pair_bodies
        for last_word in ("one", "other")
    ]
    original_compare_groups = near_duplicates.compare_groups

    def compare_groups_spy(members_df, candidate_pairs_df, *args):
        leaders_per_call.append(
            collect_sorted_values(candidate_pairs_df.select("left.leader"), "leader")
        )
        return original_compare_groups(members_df, candidate_pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "compare_groups", compare_groups_spy)
    result_df = find_near_duplicates(
        table(spark, enumerate(map(" ".join, copies + unrelated + paired_docs)))
    )
    assert collect_sorted_values(result_df.filter("kept"), "doc_id") == [
        0,
        *range(1000, 2000),
        *range(2000, 2400, 2),
    ]
    leader_comparisons, group_comparisons = leaders_per_call
    assert sum(leader < 2000 for leader in leader_comparisons) == 1
    assert len(group_comparisons) < 50 and all(
        leader >= 2000 for leader in group_comparisons
    )


def test_near_duplicate_sketches_meet_minimum_overlap():
    rng = random.Random(0)
    config = SimilarityConfig(shingle_words=1)
    for n_shared in [*range(4, 400, 4)] * 5:
        words = [f"w{n}" for n in rng.sample(range(10**9), n_shared * 5 // 4)]
        offset = rng.randint(0, n_shared // 4)
        pair = pa.array(
            [" ".join(words[: n_shared + offset]), " ".join(words[offset:])]
        )
        (*_, left_sketch, left_min_overlap), (*_, right_sketch, right_min_overlap) = (
            config.sketches(pair)
        )
        assert len(set(left_sketch) & set(right_sketch)) >= max(
            left_min_overlap, right_min_overlap
        )


def test_dedup_preserves_columns_and_keeps_one_row_per_group_without_broadcast(
    spark, monkeypatch
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(near_duplicates, "_BROADCAST_BYTES", 0)
    long_text = " ".join(random_words(random.Random(0), 700_000))
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, "again"),
        (3, "again"),
        (4, "AGAIN"),
        (5, None),
        (6, None),
    ]
    rows += [(None, "again"), (None, "again")]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, None, 1, 3, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_values(find_near_duplicates(table(spark, [])), *RESULT_COLUMNS)
        == []
    )
