"""Tests for source mixing against iterative target redistribution and expected weighted sampling probabilities."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellmart.llm import queries
from cellmart.llm.mixing import mix_sources, repeat_copies
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    table,
    with_conflicting_columns,
)
from tests.support.compare import group_rows, collect_rows, collect_sorted_values

DOC_STATS_SCHEMA = "doc_id long, source string, words long, grade double"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes, weights):
    targets, budget, uncapped_sources = {}, sum(sizes.values()), set(sizes)
    while True:
        total_weight = sum(weights[source] for source in uncapped_sources)
        targets |= {
            source: budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped_sources
            if targets[source] > 3 * sizes[source]
        }
        if not capped:
            return targets
        targets, budget, uncapped_sources = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped_sources - set(capped),
        )


def test_sources_approximate_redistributed_targets_using_full_epochs_first(
    spark, tmp_path
):
    rng = random.Random(0)
    doc_counts = {
        "": 1,
        "B": 900,
        "a": 100,
        "b": 150,
        "empty": 0,
        "é": 3,
        "\U0001f600": 300,
        None: 200,
    }
    rows = [
        (source, "word\t" * rng.randint(1, 30))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [("empty", None), *(("a", text) for text in EDGE_CASE_TEXTS)]
    docs_df = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    mixed = collect_by_id(queries.source_mix(spark, str(tmp_path)))
    assert [mixed[doc_id]["size"] for doc_id in range(len(rows))] == [
        len((text or "").encode().split()) for _, text in rows
    ]
    rows_by_source = {
        source: source_rows
        for (source,), source_rows in group_rows(mixed.values(), "source").items()
    }
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = compute_redistributed_targets(
        sizes, dict(zip(doc_counts, [5, 2, 1] * 3, strict=False))
    )
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 2
    )

    for source, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert all(
            row["target"] == pytest.approx(targets[source], rel=1e-12)
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - targets[source]) <= 15
        epochs = targets[source] / max(sizes[source], 1)
        assert {row["copies"] for row in source_rows if row["size"]} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = table(
        spark,
        [(doc_id, "only", 1, 1.0 + 2 * (doc_id % 2)) for doc_id in range(20_000)],
        DOC_STATS_SCHEMA,
    )
    weights_df = table(spark, [("only", 1.0)], WEIGHTS_SCHEMA)
    first_sample, second_sample = (
        collect_sorted_values(
            repeat_copies(mix_sources(df, weights_df, "words", "grade", share=0.6875)),
            "doc_id",
        )
        for df in (docs_df, docs_df.repartition(7))
    )
    assert first_sample == second_sample and len(first_sample) == 13_750
    # When half of the weight-1 documents are excluded, the expected exclusion rate at weight 3 is (1/2)**3.
    sampled_counts = Counter(doc_id % 2 for doc_id in first_sample)
    assert (sampled_counts[0], sampled_counts[1]) == pytest.approx(
        (5_000, 8_750), abs=150
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None, 1.0),
        (2, "a", -5, 1.0),
        (3, "a", 10, None),
        (4, "a", 10, math.nan),
        (5, "a", 10, -1.0),
    ]
    rows += [
        (6, "a", 10, 1.0),
        (6, "a", 10, 1.0),
        (None, "a", 10, 1.0),
        (7, "unweighted", 30, 1.0),
    ]
    weights_df = table(
        spark,
        [("a", 1.0), ("a", 1.0), ("absent", 9.0), ("unweighted", None)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, rows, DOC_STATS_SCHEMA)),
        weights_df,
        F.col("words"),
        "grade",
    )
    expected_copies = [
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 2),
        (6, 2),
        (7, 0),
    ]
    assert collect_sorted_values(mixed_df, "doc_id", "copies") == expected_copies
    assert set(collect_sorted_values(mixed_df, "source", "target", "_key")) == {
        ("a", 90.0, "mine"),
        ("unweighted", 0.0, "mine"),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            mix_sources(
                table(spark, [], DOC_STATS_SCHEMA),
                table(spark, [], WEIGHTS_SCHEMA),
                "words",
                "grade",
            )
        )
        == []
    )
