"""Tests for benchmark decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmart.llm.decontamination import find_overlaps, remove_contaminated
from cellmart.llm.suffix_arrays import BenchmarkSearch, suffix_array
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows, collect_sorted_values

ITEM_SCHEMA = "item_id long, text string"
SHORT_TEXTS = st.lists(st.sampled_from("aAbé"), max_size=14).map("-".join)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window_size):
    """Return the word count, the contaminated word positions and the IDs of the matching benchmark items."""
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(window_size, len(item))
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if item
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, item_ids - {None}))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=200))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(SHORT_TEXTS, min_size=1, max_size=5), st.lists(SHORT_TEXTS, max_size=5))
def test_matches_are_exact_maximal_and_cover_contaminated_words(texts, items):
    search = BenchmarkSearch(
        [str(i) for i in range(len(items))], [item.encode() for item in items], 3
    )
    for text, (n_words, item_ids, matches) in zip(
        texts, search(pa.array(texts)), strict=True
    ):
        covered = {
            position
            for start, length, *_ in matches
            for position in range(start, start + length)
        }
        assert (n_words, covered, item_ids) == brute_force_contamination(
            text, enumerate(items), 3
        )
        for start, length, item_id, item_start in matches:
            doc_suffix = tokenize(text)[start:]
            item_suffix = tokenize(items[int(item_id)])[item_start:]
            assert doc_suffix[:length] == item_suffix[:length]
            assert (
                length == min(len(doc_suffix), len(item_suffix))
                or doc_suffix[length] != item_suffix[length]
            )


@pytest.mark.parametrize("part_bytes", [10**6, 700], ids=["one_part", "several_parts"])
def test_overlaps_and_removal_match_brute_force(spark, part_bytes):
    rng = random.Random(0)
    items = [
        (item_id, " ".join(random_words(rng, rng.choice([3, 10, 30]))))
        for item_id in range(5, 25)
    ]
    items += [
        items[0],
        (5, "same id"),
        (30, items[1][1]),
        (None, "no id"),
        (31, None),
        (32, "?!"),
    ]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").upper().split()
        return ", ".join(words[rng.randrange(2) :][: rng.randrange(8, 25)])

    texts = [
        " ".join(
            [*random_words(rng, 3), sample_excerpt(), sample_excerpt()][
                : rng.randrange(3, 6)
            ]
        )
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "filler_word " * 60_000 + "NO-ID"]
    docs_df = with_conflicting_columns(table(spark, [*enumerate(texts), (0, texts[0])]))
    benchmark_df = table(spark, items, ITEM_SCHEMA)
    expected = [brute_force_contamination(text, items, 10) for text in texts]

    overlaps_df = find_overlaps(
        docs_df, with_conflicting_columns(benchmark_df), part_bytes=part_bytes
    )
    expected_rows = [
        (doc_id, n_words, len(hits), item_ids)
        for doc_id, (n_words, hits, item_ids) in enumerate(expected)
    ]
    assert collect_sorted_values(
        overlaps_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == [expected_rows[0], *expected_rows]
    clean_df = remove_contaminated(docs_df, benchmark_df, part_bytes=part_bytes)
    assert clean_df.columns == docs_df.columns
    assert set(collect_sorted_values(clean_df, "doc_id")) == {
        doc_id for doc_id, (_, hits, _) in enumerate(expected) if not hits
    }


def test_long_run_of_repeated_word_is_fully_matched(spark):
    docs_df = table(
        spark,
        [(1, "la " * 300_000), (2, "la " * 5), (None, "la " * 5 + "di " + "la " * 10)],
    )
    overlaps = collect_by_id(
        find_overlaps(docs_df, table(spark, [(7, "la " * 12)], ITEM_SCHEMA)).drop(
            "matches"
        )
    )
    assert {doc_id: row["n_hit"] for doc_id, row in overlaps.items()} == {
        1: 300_000,
        2: 0,
        None: 10,
    }


def test_empty_tables(spark):
    docs_df = table(spark, [(1, "some words")])
    benchmark_df = table(spark, [(1, "some words")], ITEM_SCHEMA)
    assert collect_sorted_values(
        find_overlaps(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert collect_rows(find_overlaps(docs_df.limit(0), benchmark_df)) == []
