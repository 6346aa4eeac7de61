"""Slowly changing dimension (SCD) Type 2 history built from periodic snapshots.

The input has one row per key and date, so the number of dates bounds the rows and versions per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "scd_start_date"
END = "scd_end_date"
IS_CURRENT = "is_current"


def build_scd2_versions(
    snapshots_df: DataFrame, key_col: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with unchanged tracked columns into one SCD2 version.

    A version's end date is exclusive and equals the next start date. A missing snapshot does not close a version.
    """
    window = Window.partitionBy(key_col).orderBy(date_col)
    tracked_values = F.struct(*tracked_cols)
    changes_df = snapshots_df.withColumn(
        "_starts", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
    ).filter("_starts")
    end_date = F.lead(date_col).over(window)
    versions_df = changes_df.select(
        key_col, *tracked_cols, F.col(date_col).alias(START), end_date.alias(END)
    )
    return versions_df.withColumn(IS_CURRENT, F.col(END).isNull())


def join_scd2_as_of(
    df: DataFrame, versions_df: DataFrame, key_col: str, date_col: str
) -> DataFrame:
    """Join each row to the SCD2 version of its key that was valid on its date, dropping unmatched rows."""
    as_of_date = F.col(date_col)
    return df.join(versions_df, key_col).filter(
        (F.col(START) <= as_of_date) & (F.col(END).isNull() | (as_of_date < F.col(END)))
    )
