"""Queries that run each corpus operator with its production parameters on a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.llm import recipe
from cellmart.llm.decontamination import find_overlaps
from cellmart.llm.language import identify_languages, train_dictionaries
from cellmart.llm.license_scan import scan_licenses
from cellmart.llm.main_text import extract_main_text
from cellmart.llm.mixing import mix_sources, prose_quality, word_count
from cellmart.llm.near_duplicates import find_near_duplicates
from cellmart.llm.secret_scan import BASE_RULES, scan_secrets
from cellmart.llm.sharding import assign_shards
from cellmart.llm.similar_vectors import find_similar_vectors
from cellmart.llm.sketches import SimilarityConfig
from cellmart.llm.token_counts import count_tokens
from cellmart.session import materialize, work_folder


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB SQL that computes the expected result of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    documents = recipe.read(spark, folder, "documents").withColumn(
        "held_out", recipe.is_held_out()
    )
    predictions = identify_languages(
        documents, train_dictionaries(documents.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size. Adding a shard requires a full reassignment."""
    assignments = assign_shards(recipe.read(spark, folder, "documents"), recipe.SHARDS)
    assignments = assignments.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return assignments.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(recipe.read(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine similarity of at least 0.9."""
    return find_similar_vectors(recipe.read(spark, folder, "embeddings"), threshold=0.9)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents by linking those whose four-word shingles have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        recipe.read(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, percent=80),
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts and spans of secrets in each document, from a full scan with an empty ledger."""
    scanned = scan_secrets(
        recipe.read(spark, folder, "documents"), work_folder(spark, "ledger")
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    counts = (
        F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    spans = alias_columns(
        base_sha256=F.sha2(_format_spans(filter_findings(*base_kinds), "kind"), 256),
        spans=_format_spans(F.col("findings"), "kind"),
    )
    return scanned.select("doc_id", *counts, *spans)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return contamination metrics for each document, based on overlaps of ten or more words with benchmark items."""
    documents = recipe.read(spark, folder, "documents")
    benchmark = recipe.read(spark, folder, "benchmark")
    return find_overlaps(documents, benchmark, recipe.BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items=F.size("item_ids").cast("long"),
            items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
            contaminated=F.col("n_hit") > 0,
            longest_match=F.coalesce(F.array_max("matches.length"), F.lit(0)),
        ),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the match spans and highest coverage."""
    matches = F.col("license_matches")
    return scan_licenses(recipe.read(spark, folder, "documents")).select(
        "doc_id",
        *alias_columns(
            n_matches=F.size(matches).cast("long"),
            licenses=F.array_join(
                F.array_sort(F.array_distinct(matches["license"])), ","
            ),
            best_coverage=F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)),
            spans=_format_spans(matches, "license"),
        ),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized data mix that favours high-quality prose."""
    documents = recipe.read(spark, folder, "documents")
    metrics = alias_columns(size=word_count("text"), quality=prose_quality("text"))
    scored = materialize(documents.select("doc_id", "source", *metrics), "measured")
    mixed = mix_sources(
        scored,
        recipe.assign_source_weights(scored),
        "size",
        "quality",
        max_epochs=recipe.MAX_EPOCHS,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    model_file = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], recipe.VOCABULARY_FILE
    )
    token_counts = count_tokens(recipe.read(spark, folder, "documents"), model_file)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return token_counts.select("doc_id", "n_tokens", n_bytes.alias("n_bytes"))
