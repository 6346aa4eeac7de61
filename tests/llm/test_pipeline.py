"""End-to-end tests for the corpus pipeline on the sample documents plus injected synthetic cases."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellmart.llm import recipe
from cellmart.session import materialize
from tests.llm.made_up import with_conflicting_columns
from tests.llm.test_decontamination import brute_force_contamination as overlap_of
from tests.llm.test_near_duplicates import brute_force_dedup as groups_of
from tests.support.compare import group_rows, collect_rows, collect_sorted_values


@pytest.fixture
def folder(data_root, tmp_path):
    shutil.copyfile(
        data_root / "sf0.001" / "benchmark.parquet", tmp_path / "benchmark.parquet"
    )
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    base_text = max(sample["text"].to_pylist(), key=lambda text: len(set(text.split())))
    benchmark_text = pq.read_table(tmp_path / "benchmark.parquet")["text"][0].as_py()
    injected_texts = [
        None,
        "12345",
        base_text,
        base_text + " and a little more",
        f"{base_text[:2000]} {benchmark_text}",
    ]
    rows = [{"doc_id": 9000 + i, "text": text} for i, text in enumerate(injected_texts)]
    documents = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
    pq.write_table(documents, tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_full_output_of_previous_stage(spark, folder):
    docs_df = with_conflicting_columns(recipe.read(spark, folder, "documents"))
    input_by_id = {row["doc_id"]: row for row in collect_rows(docs_df)}
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        stage_outputs[name] = sorted(
            collect_rows(docs_df), key=lambda row: row["doc_id"]
        )
    identified, deduplicated, decontaminated, mixed, sharded = stage_outputs.values()

    assert all(
        row == input_by_id[row["doc_id"]]
        for rows in (identified, deduplicated, decontaminated, mixed)
        for row in rows
    )
    rejected_ids = input_by_id.keys() - {row["doc_id"] for row in identified}
    assert {9000, 9001} <= rejected_ids and len(rejected_ids) <= 6
    expected_groups = groups_of([row["text"] for row in identified], 5)
    assert deduplicated == [
        row
        for row, (*_, is_kept) in zip(identified, expected_groups, strict=True)
        if is_kept
    ]
    benchmark_items = collect_sorted_values(
        recipe.read(spark, folder, "benchmark"), "item_id", "text"
    )
    assert decontaminated == [
        row
        for row in deduplicated
        if not overlap_of(row["text"], benchmark_items, 10)[1]
    ]
    assert [row["doc_id"] for row in deduplicated if row["doc_id"] >= 9000] == [
        9004
    ] and decontaminated[-1]["doc_id"] < 9000

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert {copy_counts[row["doc_id"]] for row in decontaminated} == {0, 1, 2, 3}
    assert Counter(row["doc_id"] for row in sharded) == copy_counts
    assert len(group_rows(sharded, "shard")) == 16 and len(
        group_rows(sharded, "shard", "slot")
    ) == len(sharded)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "cellmart"
    existing_paths = set(checkpoint_dir.iterdir())
    assignment_cols = ("doc_id", "shard", "slot")
    assert collect_sorted_values(
        corpus_pipeline.run(spark, folder), *assignment_cols
    ) == collect_sorted_values(docs_df, *assignment_cols)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_empty_input_returns_no_rows(spark, folder):
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet")[:0], f"{folder}/documents.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
