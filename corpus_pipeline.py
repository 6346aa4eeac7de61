"""Build training shards from raw documents: language ID, deduplication, decontamination, source mixing, sharding.

Each stage reads the full output of the previous stage, and its result is materialized before the next one starts.
When run as a script, reads ``documents.parquet`` and ``benchmark.parquet`` from a directory and writes the shards.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.llm import recipe
from cellmart.llm.decontamination import remove_contaminated
from cellmart.llm.language import identify_languages, train_dictionaries
from cellmart.llm.mixing import mix_sources, prose_quality, repeat_copies, word_count
from cellmart.llm.near_duplicates import remove_near_duplicates
from cellmart.llm.sharding import with_shards, write_shards
from cellmart.llm.sketches import SimilarityConfig
from cellmart.session import build_session, materialize, scratch_space


def _wrap_in_struct(docs: DataFrame, *top_level_cols: str) -> DataFrame:
    """Nest each row in a ``document`` struct so that columns added by an operator cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("document"), *top_level_cols)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match two languages about equally well."""
    dictionaries = train_dictionaries(docs.filter(~recipe.is_held_out()))
    predictions_df = identify_languages(
        _wrap_in_struct(docs), dictionaries, text="document.text"
    )
    return predictions_df.filter(~F.col("rejected")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    return remove_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return remove_contaminated(
        docs, recipe.read(spark, sf_dir, "benchmark"), recipe.BENCHMARK_WINDOW
    )


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their IDs."""
    size = word_count("document.text")
    quality = prose_quality("document.text")
    weights = recipe.assign_source_weights(docs)
    mixed_df = mix_sources(
        _wrap_in_struct(docs, "doc_id", "source"),
        weights,
        size,
        quality,
        max_epochs=recipe.MAX_EPOCHS,
    )
    return repeat_copies(mixed_df).select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within that shard."""
    return with_shards(docs, recipe.SHARDS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_source_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in a folder. Only the last stage's result stays on disk."""
    docs = recipe.read(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with scratch_space(spark) as materialize_output:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return materialize_output(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline on the input directory and write the shards to the output directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder to read")
    parser.add_argument("shards", help="a new folder for the shard=<n> folders")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_space(spark):
        write_shards(run(spark, args.corpus), args.shards)


if __name__ == "__main__":
    main()
