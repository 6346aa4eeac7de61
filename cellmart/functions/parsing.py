"""Parsers for dirty export values. Unparseable values become null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName, as_column

# Export timestamps are 'yyyy-MM-dd HH:mm:ss.' followed by one to six digits.
EXPORT_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}\z"

# A decimal number with optional sign and exponent, or NaN. A plain cast would also accept '5d' or '0x1p3'.
DECIMAL_NUMBER_PATTERN = (
    r"\A\s*(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)\s*\z"
)


def non_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return F.when(text != "", text)


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an export timestamp as UTC, regardless of the session time zone."""
    text = as_column(text)
    # Parsing a zone suffix costs several times as much as the rest, so it is constant-folded away in UTC sessions.
    utc_text = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(EXPORT_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a decimal string or 'NaN' as a double."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def amount(text: ColumnOrName) -> Column:
    """Parse a finite monetary amount, allowing spaces as padding or thousands separators, as in '1 234.50'."""
    return finite(decimal_number(F.replace(text, F.lit(" "))))


def flag(text: ColumnOrName) -> Column:
    """Parse true/t/yes/y/1 or false/f/no/n/0 as a boolean, ignoring case and surrounding whitespace."""
    return as_column(text).try_cast("boolean")


def is_yes(text: ColumnOrName) -> Column:
    """True for 'yes' in any case; false for all else, null and 'No internet service' included."""
    return F.lower(text).eqNullSafe("yes")
