"""Declarative data-quality checks. All row-level checks on a table share a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmart.functions import any_null, exact, alias_columns
from cellmart.operators.joins import union_all
from cellmart.session import materialize

PASS, WARN, FAIL = STATUSES = ("PASS", "WARN", "FAIL")

# Minimum pass rates, in percent, for a check with violations to warn instead of fail.
WARN_THRESHOLD = 99
LABEL_WARN_THRESHOLD = 95


@dataclass(frozen=True, eq=False)
class Check:
    """A data-quality check, defined by ``passed`` and ``total`` aggregates and a threshold on their ratio.

    If ``key`` is set, the aggregates run over distinct keys instead of rows, with each key's row count in ``_copies``.
    """

    name: str
    column: str
    passed: Column
    total: Column
    warn_from: float
    complaint: str
    key: tuple[str, ...] = ()


def not_null(column: str, warn_from: float = WARN_THRESHOLD) -> Check:
    """Check that a column has no nulls."""
    return Check(
        f"not_null({column})",
        column,
        F.count(column),
        F.count("*"),
        warn_from,
        "values missing",
    )


def _value_check(
    name: str, column: str, condition: Column, warn_from: float, message: str
) -> Check:
    return Check(
        name, column, F.count_if(condition), F.count(column), warn_from, message
    )


def in_range(
    column: str, low: float, high: float, warn_from: float = WARN_THRESHOLD
) -> Check:
    """Check that every non-null value is between ``low`` and ``high``, inclusive."""
    is_in_range = F.col(column).between(low, high)
    interval = f"[{low},{high}]"
    return _value_check(
        f"range({column},{interval})",
        column,
        is_in_range,
        warn_from,
        f"values outside {interval}",
    )


def positive(column: str, warn_from: float = WARN_THRESHOLD) -> Check:
    """Check that every non-null value is greater than zero."""
    return _value_check(
        f"positive({column})",
        column,
        F.col(column) > 0,
        warn_from,
        "values not above 0",
    )


def accepted_values(
    column: str, allowed: Sequence[str], warn_from: float = LABEL_WARN_THRESHOLD
) -> Check:
    """Check that every non-null value exactly matches an allowed value."""
    message = f"values other than {', '.join(map(str, allowed))}"
    return _value_check(
        f"accepted_values({column})",
        column,
        F.col(column).isin(*allowed),
        warn_from,
        message,
    )


def no_duplicates(*key: str, warn_from: float = WARN_THRESHOLD) -> Check:
    """Check that the key is unique, treating nulls as equal. This is the only check that passes on an empty table."""
    row_count = F.coalesce(F.sum("_copies"), F.lit(0))
    return Check(
        f"no_duplicates({','.join(key)})",
        "",
        F.count("*"),
        row_count,
        warn_from,
        "duplicate rows",
        key,
    )


def pass_rate(passed_col: str = "passed", total_col: str = "total") -> Column:
    """Return the pass percentage to two decimal places, or 0 if there was nothing to check."""
    return F.coalesce(exact.percent(passed_col, total_col), F.lit(0.0))


def _aggregate_checks(
    df: DataFrame, key: Sequence[str], checks: Iterable[Check]
) -> DataFrame:
    if key:
        df = df.groupBy(*key).agg(F.count("*").alias("_copies"))
    results = (
        F.struct(
            *alias_columns(
                check_name=F.lit(check.name),
                column_name=F.lit(check.column),
                passed=check.passed,
                total=check.total,
                warn_from=F.lit(float(check.warn_from)),
                complaint=F.lit(check.complaint),
                passes_empty=F.lit(bool(check.key)),
            )
        )
        for check in checks
    )
    return df.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check. The status uses the exact rate, not the rounded ``pass_rate``."""
    # A uniqueness check shuffles on its key. Run it separately to keep other checks' counters out of the shuffle.
    keys = dict.fromkeys(check.key for check in checks)
    check_counts = union_all(
        _aggregate_checks(df, key, [check for check in checks if check.key == key])
        for key in keys
    )

    passed, total = F.col("passed"), F.col("total")
    status = (
        F.when((total == 0) & ~F.col("passes_empty"), FAIL)
        .when(passed == total, PASS)
        .when(passed * 100 >= total * F.col("warn_from"), WARN)
        .otherwise(FAIL)
    )
    return check_counts.select(
        *alias_columns(
            table_name=F.lit(table_name),
            check_name="check_name",
            column_name="column_name",
            passed=passed,
            failed=total - passed,
            total=total,
            pass_rate=pass_rate(),
            status=status,
            details=F.format_string("%d %s", total - passed, "complaint"),
        )
    )


def count_orphans(child_df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count the orphaned child rows and distinct orphaned keys for each named foreign key relation.

    Each parent DataFrame must contain only its key columns, named as in ``child_df``. Child rows with a null
    in the key are counted separately and are not orphans. Child rows are pre-aggregated by key for all
    relations in one pass, so a hot key is a single row in the join.
    """
    columns = list(
        dict.fromkeys(
            name for parent_df in parents.values() for name in parent_df.columns
        )
    )
    grouping_sets = {
        frozenset(parent_df.columns): parent_df.columns
        for parent_df in parents.values()
    }
    key_counts = child_df.groupingSets(list(grouping_sets.values()), *columns).agg(
        *alias_columns(_key_set=F.grouping_id(), _rows=F.count("*"))
    )
    if len(parents) > 1:
        key_counts = materialize(key_counts, "child-keys")

    def get_key_counts(key: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in key
        )
        return key_counts.filter(F.col("_key_set") == grouping_id)

    return union_all(
        _count_relation_orphans(relation, get_key_counts(parent_df.columns), parent_df)
        for relation, parent_df in parents.items()
    )


def _count_relation_orphans(
    relation: str, key_counts: DataFrame, parent_df: DataFrame
) -> DataFrame:
    joined = key_counts.join(
        parent_df.distinct().withColumn("_found", F.lit(True)),
        parent_df.columns,
        "left",
    )
    has_null = any_null(parent_df.columns)
    is_orphan = ~has_null & F.isnull("_found")

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    return joined.agg(
        *alias_columns(
            relation=F.lit(relation),
            total_rows=count_rows_where(F.lit(True)),
            null_key_rows=count_rows_where(has_null),
            orphan_rows=count_rows_where(is_orphan),
            orphan_keys=F.count_if(is_orphan),
        )
    )
