"""Detect and remove training documents that overlap a benchmark, using suffix arrays of the training text.

Each task splits its documents into shards of a few megabytes, builds a suffix array over each shard's words,
and binary-searches it for every suffix of every benchmark item. No training text is shuffled. The benchmark
is sent to the tasks in size-bounded parts, and each part requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is an
n-gram of ``window`` words from an item; a shorter item counts as one window, unless it has no words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import alias_columns
from cellmart.llm.blocks import expand_struct, map_texts
from cellmart.llm.suffix_arrays import OVERLAP_SCHEMA, BenchmarkSearch
from cellmart.operators.dedup import repeat_rows
from cellmart.operators.joins import union_all
from cellmart.operators.ranking import with_running_total
from cellmart.session import materialize, scratch_space

# A benchmark part may exceed this size by at most one item.
PART_BYTES = 8 << 20


def _iter_overlap_columns(
    benchmark_df: DataFrame, text: str, window: int, part_bytes: int
) -> Iterator[Column]:
    """Yield one column per benchmark part with each text's overlap with that part. Always yields at least one."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select(
        *alias_columns(
            item_id=F.col("item_id").cast("string"), text=F.col("text").cast("binary")
        )
    )
    item_bytes = (
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    )
    items_df = (
        items_df.filter(F.isnotnull("text")).distinct().withColumn("size", item_bytes)
    )
    items_df = with_running_total(items_df, ["item_id", "text"], "size", "so_far")
    items_df = materialize(
        items_df.withColumn(
            "part", F.floor((F.col("so_far") - F.col("size")) / part_bytes)
        ),
        "items",
    )

    for part_id in sorted(
        part for (part,) in items_df.select("part").distinct().collect()
    ) or [0]:
        part = (
            items_df.filter(F.col("part") == part_id)
            .select("item_id", "text")
            .toArrow()
        )
        part = part.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        ).to_pydict()
        yield map_texts(
            text,
            functools.partial(BenchmarkSearch, part["item_id"], part["text"], window),
            OVERLAP_SCHEMA,
        )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["start"] + match["length"])
        new_word_count = max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(
            *alias_columns(words=acc["words"] + new_word_count, reach=max_end)
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(*alias_columns(words=zero, reach=zero)), merge_match
    )["words"]


def find_overlaps(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per input row with its ID, ``n_words``, ``item_ids``, ``matches`` and ``n_hit``.

    ``benchmark_df`` needs ``item_id`` and ``text`` columns. ``item_ids`` holds the sorted string IDs of items with
    a window anywhere in the untruncated text. ``matches`` holds the longest exact matches of at least one window,
    measured in words: ``start``, ``length``, ``item_id`` and ``item_start``. Ties go to the first item in each
    benchmark part. ``n_hit`` counts the words covered by any match.

    A null text in either input has no words. An item with a null ID counts toward ``n_hit`` but is not listed.
    Items are deduplicated; duplicate documents and those with a null ID each keep their row. Other columns are
    ignored. An empty benchmark matches nothing, and an empty ``documents_df`` gives an empty result.
    """
    key_columns = alias_columns(id=id_column, digest=F.xxhash64(text))
    with scratch_space(documents_df.sparkSession) as materialize_result:
        overlap_dfs = [
            materialize(
                documents_df.select(*key_columns, expand_struct(overlap)), "overlaps"
            )
            for overlap in _iter_overlap_columns(benchmark_df, text, window, part_bytes)
        ]
        by_document = union_all(overlap_dfs).groupBy(
            F.col("id").alias(id_column), "digest"
        )
        item_ids, matches = (
            F.sort_array(F.flatten(F.collect_set(name)))
            for name in ("item_ids", "matches")
        )
        aggregations = alias_columns(
            n_words=F.max("n_words"),
            item_ids=F.array_distinct(item_ids),
            matches=matches,
        )
        merged_df = by_document.agg(
            *aggregations, (F.count("*") / len(overlap_dfs)).cast("long").alias("_rows")
        ).drop("digest")
        return materialize_result(
            repeat_rows(
                merged_df.withColumn("n_hit", _count_covered_words(F.col("matches"))),
                "_rows",
            ),
            "overlaps",
        )


def remove_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`find_overlaps` would find no match."""
    for part_index, overlap in enumerate(
        _iter_overlap_columns(benchmark_df, text, window, part_bytes)
    ):
        if part_index:
            # Materialize between passes, or one task would hold this benchmark part and all earlier ones.
            documents_df = materialize(documents_df, "decontaminated")
        documents_df = documents_df.filter(F.size(overlap["matches"]) == 0)
    return documents_df
