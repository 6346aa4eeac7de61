"""Column profiling: scan a table once and return one row per column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from cellmart.functions import alias_columns, sketches


def _profile_columns(
    df: DataFrame, build_metrics: Callable[[StructField], dict[str, Column]]
) -> DataFrame:
    row_count = F.count("*")
    profiles = (
        F.struct(
            *alias_columns(
                column_name=F.lit(field.name),
                row_count=row_count,
                null_count=row_count - F.count(field.name),
                **build_metrics(field),
            )
        )
        for field in df.schema
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs per column. Empty strings and infinities do not count as missing."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        can_be_nan = isinstance(field.dataType, DoubleType | FloatType)
        return {
            "nan_count": (
                F.count_if(F.isnan(field.name)) if can_be_nan else F.lit(0).cast("long")
            )
        }

    missing_count = F.col("null_count") + F.col("nan_count")
    return _profile_columns(df, build_metrics).withColumn(
        "missing_pct", F.try_divide(missing_count * 100.0, "row_count")
    )


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute null and approximate distinct counts per column, plus min and max for numeric and string columns."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        def agg_if_type(
            agg_func: Callable[[str], Column], input_type: type, result_type: str
        ) -> Column:
            return (
                agg_func(field.name)
                if isinstance(field.dataType, input_type)
                else F.lit(None)
            ).cast(result_type)

        return {
            "distinct_count": sketches.estimate_distinct_count(field.name),
            "min_number": agg_if_type(F.min, NumericType, "double"),
            "max_number": agg_if_type(F.max, NumericType, "double"),
            "min_text": agg_if_type(F.min, StringType, "string"),
            "max_text": agg_if_type(F.max, StringType, "string"),
        }

    return _profile_columns(df, build_metrics)
