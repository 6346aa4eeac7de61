"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document is
assigned an exponentially distributed key divided by its quality, and documents are selected in key order until
the target is met. This yields one cutoff key per source that is applied row by row, so the texts themselves are
never sorted. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import (
    ColumnOrName,
    as_column,
    with_pushdown_barrier,
    alias_columns,
)
from cellmart.operators.joins import join_null_safe, salted_join, unique_column_name
from cellmart.operators.ranking import with_running_total
from cellmart.session import materialize, scratch_space

# Floor for missing or non-positive quality scores, so those documents are sampled last.
_MIN_QUALITY = 1e-100


def word_count(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def prose_quality(text: ColumnOrName) -> Column:
    """Return a score up to 1 that drops steeply with the fraction of digits and symbols. Prose scores about 0.9."""
    return F.pow(
        1 - F.try_divide(F.regexp_count(text, F.lit(r"[!-@\[-`{-~]")), F.length(text)),
        4,
    )


def _sampling_key(doc_id: Column, size: Column, quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 12) + 0.5
    ) / 2**52
    return -F.log(uniform) / F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )


def _allocate_budget(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity to the others by weight.

    This is water-filling: sources saturate in order of capacity per unit weight. Assuming any prefix is saturated
    gives a lower bound on the allocation per unit weight for the rest. The correct prefix attains the exact value.
    """
    capacity = F.col("source_size") * max_epochs
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return sources.withColumn("target", F.lit(0.0))

    eligible = sources.filter(F.col("weight") > 0).withColumn("room", capacity)
    eligible = eligible.withColumn(
        "turn", F.struct((capacity / F.col("weight")).alias("per_weight"), "source")
    )
    eligible = with_running_total(eligible, ["turn"], "room", "room_so_far")
    eligible = with_running_total(eligible, [F.desc("turn")], "weight", "weight_left")
    eligible = eligible.withColumn(
        "budget_left",
        float(share * total_size) - (F.col("room_so_far") - F.col("room")),
    )
    boundary_row = eligible.orderBy(
        F.desc(F.col("budget_left") / F.col("weight_left")), "turn"
    ).first()
    target = F.least(
        capacity.cast("double"),
        boundary_row.budget_left * F.col("weight") / boundary_row.weight_left,
    )
    return sources.withColumn("target", target)


def _build_sampling_plan(
    sampling_keys: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's row count, size, target, number of full epochs and cutoff key for the partial epoch."""
    sizes = sampling_keys.groupBy("source").agg(
        *alias_columns(source_size=F.sum("size"), count=F.count("*"))
    )
    sources = materialize(
        join_null_safe(sizes, weights, ["source"], "left").fillna({"weight": 0.0}),
        "sources",
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = materialize(
        _allocate_budget(sources, share, max_epochs).withColumn("epochs", epochs),
        "targets",
    )

    budgets = sources.select(
        "source",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
    )
    cumulative = with_running_total(
        sampling_keys.filter(F.col("size") > 0),
        ["key"],
        "size",
        "so_far",
        within=["source"],
    )
    cumulative = salted_join(cumulative, budgets, "source", "key", counts=sources)
    # Include the document that crosses the budget if doing so brings the total closer to the target.
    sampled = cumulative.filter(F.col("so_far") - F.col("size") / 2 <= F.col("budget"))
    return join_null_safe(
        sources,
        sampled.groupBy("source").agg(F.max("key").alias("cut_off")),
        ["source"],
        "left",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    quality: ColumnOrName,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Compute the source mix, adding or replacing the ``size``, ``source_size``, ``target`` and ``copies`` columns.

    The total budget is ``share`` times the size of all documents, with at most ``max_epochs`` copies of each.
    ``weights`` has two columns, source and weight; sources without a positive weight are not sampled.
    Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Documents with null or zero size get no copies, and those with null or
    non-positive quality are sampled last. Random draws depend only on ``seed``, id and size, so results are
    deterministic, and rows with the same id, size and quality are selected or skipped together. Empty input
    returns an empty DataFrame.
    """
    size = F.greatest(as_column(size).cast("long"), F.lit(0))
    key_column = unique_column_name("key", documents)
    plan_column = unique_column_name("plan", documents)
    keyed = documents.withColumn(key_column, as_column(quality)).withColumn(
        "size", with_pushdown_barrier(size)
    )
    keyed = keyed.withColumn(
        key_column,
        _sampling_key(F.col(id_column), F.col("size"), F.col(key_column), seed),
    )
    weights = weights.toDF("source", "weight").filter(
        (F.col("weight") > 0) & ~F.isnan("weight")
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )

    with scratch_space(documents.sparkSession) as persist:
        sampling_keys = materialize(
            keyed.select(*alias_columns(source=source, size="size", key=key_column)),
            "draws",
        )
        sources = persist(
            _build_sampling_plan(sampling_keys, weights, share, max_epochs), "mix"
        ).withColumnRenamed("source", source)

    plans = sources.select(
        source,
        F.struct("source_size", "target", "epochs", "cut_off").alias(plan_column),
    )
    joined = salted_join(keyed, plans, source, key_column, counts=sources)
    plan = F.col(plan_column)
    extra_copy = F.coalesce(F.col(key_column) <= plan["cut_off"], F.lit(False)).cast(
        "int"
    )
    copies = (
        F.when(F.col("size") > 0, plan["epochs"] + extra_copy).otherwise(0).cast("int")
    )
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return joined.withColumns(output_columns).drop(key_column, plan_column)


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row returned by :func:`mix_sources` ``copies`` times to produce the final mix."""
    copy_column = unique_column_name("copy", mixed)
    return mixed.withColumn(
        copy_column, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(copy_column)
