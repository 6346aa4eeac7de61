"""Cluster near-duplicate texts using bottom-k MinHash sketches.

1. Sketch each text with a single hash function, and deduplicate texts with identical shingle sets.
2. Build an inverted index of sketch values with prefix filtering. Sketches with enough overlap also overlap in
   their rarest values, so only those are indexed, and shared boilerplate does not generate candidate pairs.
3. Compare each indexed document with one leader, the most representative document in its posting lists. This
   connects a cluster of close duplicates with one comparison per document, regardless of cluster size.
4. Run tiled comparisons on documents that share a posting list but are not yet known to be connected, so no
   link is missed.

Each comparison estimates Jaccard similarity from the union of two sketches and verifies it on the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, alias_columns
from cellmart.llm.blocks import BLOCK_BYTES, expand_struct, map_texts
from cellmart.llm.sketches import SKETCH_SCHEMA, SimilarityConfig
from cellmart.llm.tiles import compare_groups
from cellmart.operators.components import connected_components
from cellmart.operators.dedup import least_per_key
from cellmart.operators.joins import salted_join
from cellmart.session import materialize, scratch_space

_DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

# Broadcast threshold for ids. The hash table uses about four times this much memory on each executor.
_BROADCAST_BYTES = 32 << 20


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a materialized id table if it is small enough. Otherwise, joining with it shuffles the texts."""
    row_bytes = sum(
        F.greatest(F.octet_length(F.col(name).cast("string")), F.lit(8))
        for name in ids.columns
    )
    return (
        F.broadcast(ids)
        if (ids.agg(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES
        else ids
    )


def _build_inverted_index(sketches: DataFrame) -> DataFrame:
    """Return (``value``, ``id``) postings with their list's ``count`` and ``leader``, omitting singleton lists."""
    postings = sketches.select(
        "id", "least_overlap", F.explode("sketch").alias("value")
    )
    counts = materialize(
        postings.groupBy("value").count().filter(F.col("count") > 1), "shared-values"
    )
    shared = salted_join(postings, counts, "value", "id", "inner", counts)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))
    shared = shared.groupBy("id", "least_overlap").agg(rarest_first.alias("values"))

    # Values unique to one sketch would sort first in the prefix, but need no posting list.
    prefix = F.slice(
        "values", 1, F.greatest(F.size("values") - F.col("least_overlap") + 1, F.lit(0))
    )
    total_frequency = F.aggregate(
        "rare.count", F.lit(0).cast("long"), lambda total, count: total + count
    )
    entries = shared.select("id", prefix.alias("rare")).withColumn(
        "company", total_frequency
    )
    entries = materialize(
        entries.select("id", "company", F.explode("rare.value").alias("value")),
        "rare-values",
    )

    stats = entries.groupBy("value").agg(
        *alias_columns(count=F.count("*"), leader=F.max(F.struct("company", "id")))
    )
    stats = materialize(stats.filter(F.col("count") > 1), "list-leaders")
    return materialize(
        salted_join(entries.drop("company"), stats, "value", "id", "inner", stats),
        "lists",
    )


def _group_key(leader: ColumnOrName, connected: Column) -> Column:
    """Build a key that groups documents by leader and by whether they are known to be connected to it."""
    return F.struct(*alias_columns(leader=leader, connected=connected))


def _assign_leaders(postings: DataFrame, texts_per_piece: int) -> DataFrame:
    """Assign each document the most frequent ``leader`` of its posting lists, and the longest list's leader as ``hub``.

    A small cluster that shares a passage with a large one is marked ``absorbed``. It is compared as part of the
    large cluster, which avoids creating another group that must be compared with all the others.
    """
    overlaps = postings.groupBy("id", "leader").agg(
        *alias_columns(overlap=F.count("*"), longest=F.max("count"))
    )
    best = F.max(F.struct("overlap", "leader", "longest"))
    hub = F.max(F.struct("longest", "leader"))["leader"]
    use_hub = (best["leader"] != hub) & (best["longest"] < texts_per_piece)
    return overlaps.groupBy("id").agg(
        *alias_columns(leader=best["leader"]["id"], hub=hub["id"], absorbed=use_hub)
    )


def _find_duplicate_edges(
    texts: DataFrame,
    postings: DataFrame,
    config: SimilarityConfig,
    texts_per_piece: int,
) -> DataFrame:
    """Return verified edges that connect all near duplicates among the indexed documents."""
    id_type = texts.schema["id"].dataType.simpleString()
    load = F.greatest(
        F.lit(1 / texts_per_piece), F.octet_length("text") / (BLOCK_BYTES / 2)
    )

    def find_edges(members: DataFrame, group_pairs: DataFrame) -> DataFrame:
        members = members.select("group", "id", "load", "text")
        edges = compare_groups(
            members, group_pairs, config.links, f"one {id_type}, other {id_type}"
        )
        return materialize(edges, "confirmed")

    assignments = materialize(_assign_leaders(postings, texts_per_piece), "leaders")
    candidates = texts.join(_broadcast_if_small(assignments.select("id")), "id").join(
        assignments, "id"
    )
    candidates = materialize(candidates.withColumn("load", load), "listed-texts")

    followers = candidates.filter(F.col("id") != F.col("leader")).withColumn(
        "group", _group_key("leader", F.lit(False))
    )
    leader_ids = materialize(
        followers.select(F.col("leader").alias("id")).distinct(), "elected"
    )
    leaders = candidates.join(leader_ids, "id").withColumn(
        "group", _group_key("id", F.lit(True))
    )
    leader_pairs = leader_ids.select(
        *alias_columns(
            left=_group_key("id", F.lit(True)), right=_group_key("id", F.lit(False))
        )
    )
    leader_edges = find_edges(followers.unionByName(leaders), leader_pairs)

    confirmed = leader_edges.select(*alias_columns(id="other", confirmed=F.lit(True)))
    connected = (F.isnotnull("confirmed") | (F.col("id") == F.col("leader"))) & ~F.col(
        "absorbed"
    )
    group = _group_key(
        F.when(connected, F.col("leader")).otherwise(F.col("hub")), connected
    )
    grouped = candidates.join(confirmed, "id", "left").withColumn("group", group)
    group_index = materialize(
        postings.select("id", "value")
        .join(grouped, "id")
        .select("value", "group")
        .distinct(),
        "seats",
    )
    pairs = group_index.withColumnRenamed("group", "left").join(
        group_index.withColumnRenamed("group", "right"), "value"
    )
    needs_check = (F.col("left") < F.col("right")) | (
        (F.col("left") == F.col("right")) & ~F.col("left.connected")
    )
    return leader_edges.unionByName(
        find_edges(
            grouped, pairs.filter(needs_check).select("left", "right").distinct()
        )
    )


def find_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = _DEFAULT_SIMILARITY_CONFIG,
    id_column: str = "doc_id",
    text: str = "text",
    texts_per_piece: int = 128,
) -> DataFrame:
    """Cluster near duplicates and return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace and ASCII-lowercased, without truncation. ``component_id`` is the minimum
    id in the connected component, and that document is marked ``kept``. Rows with a null id, null text or no
    words are never matched and always kept. Rows that share an id are assumed to be exact duplicates and get
    the same result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = documents.select(
        *alias_columns(id=id_column, text=F.coalesce(text, F.lit("")))
    )
    sketch = map_texts("text", lambda: config.sketches, SKETCH_SCHEMA)
    is_eligible = F.isnotnull("id") & (F.col("n_shingles") > 0)

    with scratch_space(documents.sparkSession) as persist:
        sketches = materialize(texts.select("id", expand_struct(sketch)), "sketches")
        deduplicated = materialize(
            least_per_key(sketches.filter(is_eligible), ["fingerprint"]), "originals"
        )
        components = connected_components(
            _find_duplicate_edges(
                texts, _build_inverted_index(deduplicated), config, texts_per_piece
            )
        )

        labelled = deduplicated.join(components, F.col("id") == F.col("node"), "left")
        labels = labelled.select(
            "fingerprint", F.coalesce("component", "id").alias("component")
        )
        joined = salted_join(
            sketches.select("id", "n_shingles", "fingerprint"),
            labels,
            "fingerprint",
            "id",
        )
        component = F.when(is_eligible, F.col("component")).otherwise(F.col("id"))
        columns = alias_columns(
            n_shingles="n_shingles",
            component_id=component,
            kept=component.eqNullSafe(F.col("id")),
        )
        return persist(
            joined.select(F.col("id").alias(id_column), *columns), "near-duplicates"
        )


def remove_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = _DEFAULT_SIMILARITY_CONFIG,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, with all their columns, deduplicated by id."""
    with scratch_space(documents.sparkSession) as persist:
        clusters = find_near_duplicates(documents, config, id_column, text)
        dropped_ids = persist(
            clusters.filter(~F.col("kept")).select(id_column).distinct(), "surplus-ids"
        )
        id_counts = (
            clusters.filter("kept").groupBy(id_column).agg(F.count("*").alias("n_rows"))
        )
        repeated_ids = persist(
            id_counts.filter(F.col("n_rows") > 1).select(id_column), "repeated-ids"
        )
    unique_docs = documents.join(
        _broadcast_if_small(dropped_ids.unionByName(repeated_ids)),
        id_column,
        "left_anti",
    )
    repeated_docs = documents.join(
        _broadcast_if_small(repeated_ids), id_column, "left_semi"
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates([id_column]))
