"""Tests for the built-in corpus queries on the sample tables: output columns and parity with any reference SQL."""

from __future__ import annotations

import hashlib
import html
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from cellmart.llm import queries
from cellmart.llm.secret_scan import BASE_RULES
from tests.llm.made_up import collect_by_id, table
from tests.llm.test_secret_scan import brute_force as secrets_in
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    get_physical_plan,
    collect_rows,
)
from tests.support.losses import run_with_shuffle_loss


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.embedding_groups,
        queries.benchmark_overlaps,
    ],
)
def test_results_match_reference_sql(spark, folder, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        reference = conn.sql(queries.get_reference_sql(query.__name__))
        expected = [
            dict(zip(reference.columns, row, strict=True))
            for row in reference.fetchall()
        ]
    assert_same_rows(collect_rows(query(spark, folder)), expected)


def test_sixteen_shards_are_balanced_within_tolerance(spark, folder, texts):
    rows = collect_by_id(queries.document_shards(spark, folder))
    sizes = {
        shard: sum(row["size"] for row in group)
        for (shard,), group in group_rows(rows.values(), "shard").items()
    }
    assert rows.keys() == texts.keys() and sorted(sizes) == list(range(16))
    assert max(sizes.values()) <= 1.001 * min(sizes.values())
    assert {(row["law"], row["grown_shard"]) for row in rows.values()} == {
        ("bytes", None)
    }


def test_page_text_matches_full_article_element(spark, folder):
    extracted = collect_by_id(queries.page_texts(spark, folder), "page_id")
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected = {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        assert extracted[page["page_id"]] == expected


def test_secret_spans_are_counted_and_hashed(spark, folder, texts):
    rows = collect_by_id(queries.document_secrets(spark, folder))
    for doc_id, text in texts.items():
        spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in secrets_in(text, BASE_RULES)
        )
        counts = {f"n_{rule.kind}": spans.count(rule.kind) for rule in BASE_RULES}
        digest = hashlib.sha256(spans.encode()).hexdigest()
        assert rows[doc_id] == {
            "doc_id": doc_id,
            **counts,
            "base_sha256": digest,
            "spans": spans,
        }
    assert any(row["spans"] for row in rows.values())


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    # These are fake test credentials.
    expected = {
        f'é token = "{"0a" * 16}"': "assign:2:43,hex:11:43",
        "password = 1234567": "",
        None: "",
    }
    table(spark, enumerate(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.document_secrets(spark, str(tmp_path)))
    for doc_id, spans in enumerate(expected.values()):
        assert rows[doc_id]["spans"] == spans
        assert rows[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_reported_licenses_match_license_notices(spark, folder, texts):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    actual = {
        doc_id: row["licenses"]
        for doc_id, row in collect_by_id(
            queries.document_licenses(spark, folder)
        ).items()
    }
    assert actual == {
        doc_id: ",".join(name for name, notice in notices.items() if notice in text)
        for doc_id, text in texts.items()
    }
    assert set(actual.values()) >= set(notices)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.page_texts,
        queries.document_licenses,
        queries.document_token_counts,
    ],
)
def test_per_document_queries_use_single_arrow_pass_without_shuffle(
    spark, folder, query
):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(query(spark, folder)), re.MULTILINE
    )
    assert (
        plan_nodes.count("Scan"),
        plan_nodes.count("ArrowEvalPython"),
        plan_nodes.count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    "query",
    [queries.document_shards, queries.source_mix, queries.near_duplicate_groups],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    sf_dir = str(data_root / "sf0.001")
    assert_same_rows(
        run_with_shuffle_loss(spark, sf_dir, query), collect_rows(query(spark, sf_dir))
    )
