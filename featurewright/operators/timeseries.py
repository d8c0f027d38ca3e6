"""Time filters and time-windowed features per key.

Windows are aligned to multiples of their slide since the epoch and are
computed on integer microseconds, so they are exact and independent of the
session time zone.  A row of a sliding window of ``size`` and ``slide`` lands in
``size / slide`` windows; the rows are expanded in place (no shuffle) and then
aggregated by ``(key, window end)`` with a map-side partial aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    epoch_micros,
    is_weekend_local,
    month_id_of_epoch_seconds,
    time_of_day_micros,
)


def _utc(value) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value


def _ts_literal(value) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    micros = int(_utc(value).timestamp()) * MICROS_PER_SECOND + _utc(value).microsecond
    return F.timestamp_micros(F.lit(micros))


def filter_time_range(df: DataFrame, ts: str | None, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= ts < end`` (UTC).  Each bound is optional.

    The comparison is between the raw column and a timestamp literal, so the
    predicate reaches the Parquet scan.  Without ``ts`` the frame is returned
    unchanged.
    """
    if ts is None:
        return df
    if start is not None:
        df = df.where(F.col(ts) >= _ts_literal(start))
    if end is not None:
        df = df.where(F.col(ts) < _ts_literal(end))
    return df


def between_time(df: DataFrame, ts: str, t0: _dt.time, t1: _dt.time) -> DataFrame:
    """Rows whose UTC time of day lies in ``[t0, t1]``, on any date.

    Both bounds are included.  When ``t0 > t1`` the window wraps past midnight.
    """
    def micros(t: _dt.time) -> int:
        return ((t.hour * 60 + t.minute) * 60 + t.second) * MICROS_PER_SECOND + t.microsecond

    tod = time_of_day_micros(ts)
    lo, hi = micros(t0), micros(t1)
    if lo <= hi:
        return df.where((tod >= lo) & (tod <= hi))
    return df.where((tod >= lo) | (tod <= hi))


def window_ends(ts: str, size_minutes: int, slide_minutes: int | None = None) -> Column:
    """Array of the epoch-second ends of every window holding ``ts``.

    Windows are ``[start, start + size)`` with ``start`` a multiple of the slide
    since the epoch.  ``size`` must be a multiple of ``slide``.
    """
    slide_minutes = slide_minutes or size_minutes
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    step = slide_minutes * MICROS_PER_MINUTE
    us = epoch_micros(ts)
    base = us - F.pmod(us, F.lit(step))
    n = size_minutes // slide_minutes
    return F.array(*[((base + F.lit(i * step)) / F.lit(MICROS_PER_SECOND)).cast("long") for i in range(1, n + 1)])


def windowed_aggregate(
    df: DataFrame,
    key: str,
    ts: str,
    size_minutes: int,
    slide_minutes: int | None,
    aggs: dict[str, Column],
    key_alias: str = "zip",
) -> DataFrame:
    """Aggregate ``aggs`` per ``(key, window end)``; rows with NULL key or time drop out.

    Returns ``key_alias``, ``window_end`` (epoch seconds, bigint) and one column per
    aggregate.  Empty windows give no row.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    expanded = rows.select(
        F.col(key).alias(key_alias),
        F.explode(window_ends(ts, size_minutes, slide_minutes)).alias("window_end"),
        *[F.col(c) for c in df.columns if c not in (key, ts)],
    )
    return expanded.groupBy(key_alias, "window_end").agg(*[c.alias(n) for n, c in aggs.items()])


def pickup_features(trips: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Mean fare and trip count per pickup zip over 1-hour windows every 15 minutes.

    Input: one row per trip with ``pickup_zip``, ``fare_amount`` and the pickup
    time.  Output columns: ``zip int, ts int, yyyy_mm string,
    mean_fare_window_1h_pickup_zip float, count_trips_window_1h_pickup_zip int``;
    ``ts`` is the window end in epoch seconds and ``yyyy_mm`` its UTC month.
    """
    agg = windowed_aggregate(
        trips.select("pickup_zip", ts, "fare_amount"),
        "pickup_zip",
        ts,
        60,
        15,
        {"mean_fare": F.avg("fare_amount"), "n": F.count(F.lit(1))},
    )
    return agg.select(
        F.col("zip").cast("int").alias("zip"),
        F.col("window_end").cast("int").alias("ts"),
        month_id_of_epoch_seconds(F.col("window_end")).alias("yyyy_mm"),
        F.col("mean_fare").cast("float").alias("mean_fare_window_1h_pickup_zip"),
        F.col("n").cast("int").alias("count_trips_window_1h_pickup_zip"),
    )


def dropoff_features(trips: DataFrame, ts: str = "tpep_dropoff_datetime", tz: str = "America/New_York") -> DataFrame:
    """Trip count per dropoff zip over 30-minute tumbling windows, with a weekend flag.

    Output columns: ``zip int, ts int, yyyy_mm string,
    count_trips_window_30m_dropoff_zip int, dropoff_is_weekend int``.  The
    weekend flag and month come from the window **end**; the flag reads the end
    as local time in ``tz``.
    """
    agg = windowed_aggregate(
        trips.select("dropoff_zip", ts),
        "dropoff_zip",
        ts,
        30,
        30,
        {"n": F.count(F.lit(1))},
    )
    return agg.select(
        F.col("zip").cast("int").alias("zip"),
        F.col("window_end").cast("int").alias("ts"),
        month_id_of_epoch_seconds(F.col("window_end")).alias("yyyy_mm"),
        F.col("n").cast("int").alias("count_trips_window_30m_dropoff_zip"),
        is_weekend_local(F.timestamp_seconds(F.col("window_end")), tz).alias("dropoff_is_weekend"),
    )


def day_bounds(run_date) -> tuple[_dt.datetime, _dt.datetime]:
    """``(previous midnight, run_date midnight)`` in UTC for a daily refresh."""
    end = _utc(run_date)
    end = end.replace(hour=0, minute=0, second=0, microsecond=0)
    return end - _dt.timedelta(days=1), end


__all__ = [
    "MICROS_PER_DAY",
    "between_time",
    "day_bounds",
    "dropoff_features",
    "filter_time_range",
    "pickup_features",
    "window_ends",
    "windowed_aggregate",
]
