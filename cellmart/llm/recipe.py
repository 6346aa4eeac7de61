"""Settings and helpers shared by the built-in corpus queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmart.operators.ranking import with_row_number

SHARDS = 16
BENCHMARK_WINDOW = 10
MAX_EPOCHS = 3
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of the documents excluded from model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def assign_source_weights(documents: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in code point order, nulls last."""
    ranked = with_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )
