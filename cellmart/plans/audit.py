"""Cleaning audit for a feed: row counts per stage and the rejected rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import any_null, alias_columns
from cellmart.operators.checks import FAIL, PASS, WARN, pass_rate
from cellmart.operators.dedup import find_duplicate_candidates, find_dropped_duplicates
from cellmart.operators.layout import rebalance_partitions
from cellmart.plans.silver import Cleaning

DEDUP_STAGE = "duplicates"

# A stage with failed rows gets WARN instead of FAIL if its pass rate exceeds this percentage.
STAGE_WARN_THRESHOLD_PCT = 95


def compute_stage_funnel(
    raw_df: DataFrame,
    cleaning: Cleaning,
    stages: Collection[str] | None = None,
    survivors: int | None = None,
) -> DataFrame:
    """Count passed and failed rows per cleaning stage in a single scan. Defaults to all stages.

    Each stage evaluates only the rows that passed the previous one. A row whose condition is null is
    dropped but counts as neither passed nor failed. Percentages are relative to the whole feed, except
    for the final 'duplicates' stage, which uses its own input count. That stage shuffles the keys
    unless ``survivors``, the row count after deduplication, is provided.
    """
    stage_counts: dict[str, tuple[Column, Column, Column]] = {}
    reaches_stage = F.lit(True)
    for stage, condition in cleaning.stages.items():
        passes_stage = F.expr(condition)
        stage_counts[stage] = (
            F.count_if(reaches_stage & passes_stage),
            F.count_if(reaches_stage & ~passes_stage),
            F.count("*"),
        )
        reaches_stage = reaches_stage & passes_stage
    if survivors is None:
        distinct_count = F.count_distinct(
            F.when(reaches_stage, F.struct(*cleaning.key))
        )
    else:
        distinct_count = F.lit(survivors).cast("long")
    stage_counts[DEDUP_STAGE] = (
        distinct_count,
        F.count_if(reaches_stage) - distinct_count,
        F.count_if(reaches_stage),
    )

    outcomes = (
        F.struct(
            *alias_columns(
                stage=F.lit(stage), passed=passed, failed=failed, total=total
            )
        )
        for stage, (passed, failed, total) in stage_counts.items()
        if stages is None or stage in stages
    )
    counts_df = cleaning.parse(raw_df).agg(F.array(*outcomes).alias("outcomes"))
    status = (
        F.when(F.col("failed") == 0, PASS)
        .when(F.col("pass_pct") > STAGE_WARN_THRESHOLD_PCT, WARN)
        .otherwise(FAIL)
    )
    return (
        counts_df.select(F.lit(cleaning.name).alias("table_name"), F.inline("outcomes"))
        .withColumn("pass_pct", pass_rate())
        .withColumn("status", status)
    )


def get_rejected_rows(raw_df: DataFrame, cleaning: Cleaning) -> DataFrame:
    """Return the unmodified raw rows that are excluded from silver, with a ``reason`` column.

    The reason is 'missing' if a required value is null or unparseable, else 'out_of_range' if a stage
    drops the row, else 'duplicate'. The rejected and silver row counts add up to the raw row count.
    Output partitions are balanced even when a single row is heavily duplicated.
    """

    def parse_with_raw(df: DataFrame) -> DataFrame:
        return cleaning.parse(df, keep=[F.struct(*raw_df.columns).alias("_delivered")])

    parsed_df = parse_with_raw(raw_df)
    invalid_df = parsed_df.filter(~cleaning.is_valid.eqNullSafe(True)).select(
        "_delivered.*",
        F.when(any_null(cleaning.required), "missing")
        .otherwise("out_of_range")
        .alias("reason"),
    )
    candidates_df = find_duplicate_candidates(
        parsed_df.filter(cleaning.is_valid).select(*cleaning.key, "_delivered"),
        cleaning.key,
    )
    duplicates_df = find_dropped_duplicates(
        parse_with_raw(candidates_df.select("_delivered.*")), cleaning.key
    )
    return rebalance_partitions(invalid_df, ["reason"]).union(
        duplicates_df.select("_delivered.*", F.lit("duplicate").alias("reason"))
    )
