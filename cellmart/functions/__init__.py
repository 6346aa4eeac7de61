"""Column expressions that use only Spark built-in functions, so they benefit from code generation."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true if any of the columns is null."""
    return functools.reduce(operator.or_, map(F.isnull, columns))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive expression.

    Spark pushes a filter below a projection by inlining the projected expression. It does not
    do that for a generator, and this one yields exactly one row per input row.
    """
    return F.stack(F.lit(1), value)
