"""Extract UTC date and time parts from timestamps. Spark's built-in date functions use the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmart.functions import ColumnOrName


def _epoch_hour(moment: ColumnOrName) -> Column:
    return F.floor(F.unix_seconds(moment) / 3600)


def date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def date_text(moment: ColumnOrName) -> Column:
    """Return the UTC date as 'yyyy-MM-dd', the format used for partition values."""
    return date(moment).cast("string")


def hour(moment: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(_epoch_hour(moment), 24).cast("int")


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(_epoch_hour(moment) * 3600)


def hour_key(day: ColumnOrName, hour_of_day: Column | int) -> Column:
    """Encode a date and an hour as a yyyyMMddHH integer key."""
    return (
        (F.year(day).cast("long") * 100 + F.month(day)) * 100 + F.dayofmonth(day)
    ) * 100 + hour_of_day


def time_key(moment: ColumnOrName) -> Column:
    """Encode a timestamp's UTC date and hour as a yyyyMMddHH integer key."""
    return hour_key(date(moment), hour(moment))
