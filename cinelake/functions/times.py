"""Calendar fields of epoch-second rating times, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
# Unix day numbers of 0001-01-01 and 9999-12-31, the range of Spark dates.
_FIRST_DAY = -719162
_LAST_DAY = 2932896
# Epoch seconds a little outside that range still fit a timestamp, so a time
# zone shift can be applied before the year check.
_SAFE_LOW = (_FIRST_DAY - 2) * _SECONDS_PER_DAY
_SAFE_HIGH = (_LAST_DAY + 2) * _SECONDS_PER_DAY


def _unix_day(epoch_seconds: Column) -> Column:
    return F.floor(epoch_seconds / F.lit(_SECONDS_PER_DAY))


def epoch_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds; NULL outside the years 1 to 9999."""
    day = _unix_day(epoch_seconds)
    in_range = day.between(_FIRST_DAY, _LAST_DAY)
    return F.when(in_range, F.date_from_unix_date(day.cast("int")))


def epoch_month(epoch_seconds: Column) -> Column:
    """First day of the UTC calendar month; NULL outside the years 1 to 9999."""
    return F.trunc(epoch_day(epoch_seconds), "month")


def epoch_year(epoch_seconds: Column) -> Column:
    """UTC calendar year; NULL outside the years 1 to 9999."""
    return F.year(epoch_day(epoch_seconds))


def local_time(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` (daylight saving applied) as TIMESTAMP_NTZ.

    NULL when the local time falls outside the years 1 to 9999, as for times
    given in milliseconds.
    """
    safe = epoch_seconds.between(_SAFE_LOW, _SAFE_HIGH)
    seconds = F.when(safe, epoch_seconds)
    utc = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.when(F.year(local).between(1, 9999), local)
