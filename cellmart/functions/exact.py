"""Decimal-exact arithmetic on double columns, with HALF_UP rounding (ties away from zero).

A KPI must not depend on summation order: the mean of 1.00 and 1.01 is 1.005 and must be reported
as 1.01, even though the nearest double is just below 1.005. Spark's decimal type handles this
correctly, but converts every double to a string and sums on the heap. This module instead scales
values to integer millionths (fixed-point values), which doubles add exactly up to 2**53.
Aggregations sum the integer and fractional parts separately and round on the remainder, so a sum
stays exact as long as a double can represent its integer part.

Values are never truncated and no errors are raised. A value with more than six decimal places, or too
large for a double to resolve millionths, is summed with ordinary double precision.
"""

from __future__ import annotations

import functools
import operator
import sys
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, as_column

DECIMAL_PLACES = 6
SCALE_FACTOR = 10.0**DECIMAL_PLACES

_NEXT_AFTER_ONE = 1.0 + sys.float_info.epsilon

# Doubles this large cannot resolve millionths. These rare values fall back to slower decimal rounding.
_LARGE_VALUE_THRESHOLD = 2.0**32


def to_fixed_point(value: ColumnOrName) -> Column:
    """Scale a value to millionths. The result is an exact integer for values with up to six decimal places."""
    value = as_column(value)
    scaled = value * SCALE_FACTOR
    nearest_integer = F.rint(scaled)
    return F.when(nearest_integer / SCALE_FACTOR == value, nearest_integer).otherwise(
        scaled
    )


def _round_half_up(scaled: Column) -> Column:
    # rint rounds ties to even; scaling by 1 + epsilon makes them round away from zero.
    return F.rint(scaled * _NEXT_AFTER_ONE)


def _round_and_unscale(scaled: Column, places: int) -> Column:
    """Round a scaled value to the nearest integer, then divide by 10**places."""
    # Adding 0.0 normalizes negative zero.
    return _round_half_up(scaled) / 10.0**places + 0.0


def quotient(
    fixed_point_value: Column, divisor: Column | float = 1, places: int = 2
) -> Column:
    """Divide a fixed-point value by an integer, then round and unscale. Return null if the divisor is 0."""
    return _round_and_unscale(
        F.try_divide(
            fixed_point_value, F.lit(divisor * 10.0 ** (DECIMAL_PLACES - places))
        ),
        places,
    )


def rounded(value: ColumnOrName, places: int = 2) -> Column:
    """Round a value based on its decimal representation."""
    return F.when(
        F.abs(value) < _LARGE_VALUE_THRESHOLD,
        quotient(to_fixed_point(value), places=places),
    ).otherwise(F.round(value, places))


def product(
    count: ColumnOrName, *amounts: ColumnOrName, per: Column | int = 1
) -> Column:
    """Multiply a count by two-decimal amounts, divide by the integer ``per`` and round to two places.

    Decimal arithmetic is slow, so this is intended for summary rows.
    """
    count, amounts, per = as_column(count), [*map(as_column, amounts)], F.lit(per)
    decimal_amounts = (amount.try_cast("decimal(17, 2)") for amount in amounts)
    decimal_result = F.round(
        F.try_divide(
            functools.reduce(
                F.try_multiply, decimal_amounts, count.cast("decimal(19, 0)")
            ),
            per,
        ),
        2,
    )
    return F.coalesce(
        decimal_result.cast("double"),
        F.try_divide(functools.reduce(operator.mul, amounts, count), per),
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two counts as a percentage rounded to two places, or null if ``denominator`` is 0."""
    return _round_and_unscale(
        F.try_divide(as_column(numerator) * 10_000.0, denominator), 2
    )


def percent_where(condition: ColumnOrName) -> Column:
    """Aggregate function: return the percentage of all rows where the condition is true."""
    return percent(F.count_if(condition), F.count("*"))


class ExactSum(NamedTuple):
    """A sum split into an integer part and a remainder in millionths. Both parts can be re-aggregated."""

    units: Column
    millionths: Column

    @classmethod
    def of(cls, value: ColumnOrName) -> ExactSum:
        """Aggregate function: sum the non-null values."""
        value, units = as_column(value), F.rint(value)
        remainder = (value - units) * SCALE_FACTOR
        return cls(
            F.sum(units),
            F.sum(
                F.when(
                    F.rint(value * SCALE_FACTOR) / SCALE_FACTOR == value,
                    F.rint(remainder),
                ).otherwise(remainder)
            ),
        )

    @classmethod
    def stored(cls, name: str) -> ExactSum:
        """Read a row's partial sum from the columns produced by :func:`partial_sums`."""
        return cls(*map(F.col, partial_sum_columns(name)))

    @classmethod
    def of_stored(cls, name: str) -> ExactSum:
        """Aggregate function: merge the partial sums produced by :func:`partial_sums`."""
        return cls(*map(F.sum, partial_sum_columns(name)))

    def total(self) -> Column:
        """Return the sum rounded to two places."""
        carry = F.nanvl(F.rint(self.millionths / SCALE_FACTOR), F.lit(0.0))
        return ExactSum(
            self.units + carry, self.millionths - carry * SCALE_FACTOR
        ).mean(1)

    def mean(self, count: Column | int, places: int = 2) -> Column:
        """Return the rounded mean of ``count`` summed values, or null if ``count`` is 0."""
        count, output_scale = F.lit(count), 10.0**places
        approx_mean = F.rint(F.try_divide(self.units, count))
        # Move one unit toward zero so the remainder has the same sign as the result.
        integer_part = approx_mean - F.signum(approx_mean)
        scaled_remainder = F.try_divide(
            (self.units - integer_part * count) * SCALE_FACTOR + self.millionths,
            count * (SCALE_FACTOR / output_scale),
        )
        return F.nanvl(
            (integer_part * output_scale + _round_half_up(scaled_remainder))
            / output_scale
            + 0.0,
            approx_mean,
        )


def partial_sum_columns(*names: str) -> list[str]:
    """Return the output column names that :func:`partial_sums` uses for the given columns."""
    return [f"_{name}_{part}" for name in names for part in ExactSum._fields]


def partial_sums(*names: str) -> list[Column]:
    """Build partial sum expressions whose results can be stored and re-aggregated without losing precision."""
    parts = (part for name in names for part in ExactSum.of(name))
    return [
        part.alias(alias)
        for part, alias in zip(parts, partial_sum_columns(*names), strict=True)
    ]


def mean(value: ColumnOrName, places: int = 2) -> Column:
    """Aggregate function: return the rounded mean of the non-null values."""
    return ExactSum.of(value).mean(F.count(value), places)


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the non-null values, rounded to two places."""
    return ExactSum.of(value).total()


def deviation(value: ColumnOrName) -> Column:
    """Aggregate function: return the sample standard deviation to two places, or null for a single value."""
    # A square root is rarely a terminating decimal. When it is, rounding to 11 places first
    # removes floating-point noise so ties round correctly.
    return _round_and_unscale(F.rint(F.stddev_samp(value) * 1e11) / 1e9, 2)
