"""Time bucketing on exact integer microseconds.

Every helper here works on epoch microseconds, so results never depend on the
session time zone: a ``timestamp`` value is an instant, and its epoch count is
the same everywhere.  Wall-clock values in a named zone go through
``from_utc_timestamp``, which shifts by that zone's offset at the instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# 1970-01-01 was a Thursday; with Monday = 0 its weekday index is 3.
_EPOCH_WEEKDAY = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 UTC of a ``timestamp`` (an instant)."""
    return F.unix_micros(_col(ts))


def _floor_div(us: Column, step: int) -> Column:
    return ((us - F.pmod(us, F.lit(step))) / F.lit(step)).cast("long")


def floor_epoch(ts, minutes: int) -> Column:
    """Round a timestamp **down** to a multiple of ``minutes`` since the epoch.

    Returns epoch seconds (bigint).  A value exactly on a boundary stays.
    """
    step = minutes * MICROS_PER_MINUTE
    us = epoch_micros(ts)
    return ((us - F.pmod(us, F.lit(step))) / F.lit(MICROS_PER_SECOND)).cast("long")


def ceil_epoch(ts, minutes: int) -> Column:
    """Round a timestamp **up** to a multiple of ``minutes`` since the epoch.

    Returns epoch seconds (bigint).  A value on the boundary stays; one
    microsecond later moves up a whole step.  NULL gives NULL.
    """
    step = minutes * MICROS_PER_MINUTE
    us = epoch_micros(ts)
    return ((us + F.pmod(-us, F.lit(step))) / F.lit(MICROS_PER_SECOND)).cast("long")


def epoch_seconds_of_micros(us: Column) -> Column:
    """Whole epoch seconds, rounded down, of an epoch-microsecond count."""
    return _floor_div(us, MICROS_PER_SECOND)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    days = _floor_div(epoch_micros(ts), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def date_of_epoch_seconds(secs) -> Column:
    days = _floor_div(_col(secs).cast("long") * F.lit(MICROS_PER_SECOND), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_id_of_date(d: Column) -> Column:
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def month_id(ts) -> Column:
    """``YYYY-MM`` of an instant in UTC (the feature-table partition value)."""
    return month_id_of_date(utc_date(ts))


def month_id_of_epoch_seconds(secs) -> Column:
    return month_id_of_date(date_of_epoch_seconds(secs))


def time_of_day_micros(ts) -> Column:
    """Microseconds since UTC midnight of the same day."""
    return F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY))


def local_micros(ts, tz: str) -> Column:
    """Wall-clock microseconds of an instant in zone ``tz``, counted as if UTC."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def is_weekend_local(ts, tz: str = "America/New_York") -> Column:
    """1 if the instant falls on a Saturday or Sunday in ``tz``, else 0; NULL stays NULL."""
    days = _floor_div(local_micros(ts, tz), MICROS_PER_DAY)
    weekday = F.pmod(days + F.lit(_EPOCH_WEEKDAY), F.lit(7))
    return F.when(weekday.isNull(), F.lit(None)).otherwise((weekday >= 5).cast("int"))


def timestamp_of_epoch_seconds(secs) -> Column:
    return F.timestamp_seconds(_col(secs))
