"""Fixed-offset local time and durations.

All functions work on instants and do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_hours(ts: Column, hours: int) -> Column:
    """``ts`` minus exactly ``hours`` hours, with no daylight-saving rule; NULL stays NULL."""
    return ts - F.make_dt_interval(hours=F.lit(hours))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with fractional seconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``, over 60, as a double.

    Each end is truncated to the second first, so 10:00:00.9 to 10:00:01.1 is
    one second.  NULL if either end is NULL; negative values stay.
    """
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(60.0)


def epoch_day(ts: Column) -> Column:
    """Calendar date of ``ts`` read in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
