import bisect
import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from featurewright.plans import trip_profiles
from featurewright.session import run_dir
from featurewright.sources.taxi import read_trips


def check_profile(found, values):
    held = sorted(v for v in values if v is not None and not math.isnan(v))
    assert (found.rows, found.missing) == (len(values), len(values) - len(held))
    if not held:
        assert found.distinct_approx == 0 and found.mean is found.min is found.q50 is found.max is None
        return
    distinct = len(set(held))
    assert abs(found.distinct_approx - distinct) <= max(1, 0.05 * distinct)
    assert math.isclose(found.mean, math.fsum(held) / len(held), rel_tol=1e-9, abs_tol=1e-9)
    assert (found.min, found.max) == (held[0], held[-1])
    assert found.min <= found.q25 <= found.q50 <= found.q75 <= found.max
    for p, q in ((0.25, found.q25), (0.5, found.q50), (0.75, found.q75)):
        first, last = bisect.bisect_left(held, q) + 1, bisect.bisect_right(held, q)
        assert first <= last  # the value occurs
        assert first - 0.01 * len(held) - 1 <= p * len(held) <= last + 0.01 * len(held) + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weekly_profiles_match_the_trips(spark, request, which):
    d = request.getfixturevalue(which)
    columns = trip_profiles.WATCHED_COLUMNS
    by_day = defaultdict(list)
    for r in read_trips(spark, d).select(F.expr("cast(unix_micros(tpep_pickup_datetime) div 86400000000 as int)").alias("d"), *columns).collect():
        by_day[r.d].append(r)
    found = trip_profiles.trip_weekly_profile(spark, d).withColumn("d", F.unix_date("day")).collect()
    assert sorted((r.d, r.column) for r in found) == sorted((day, c) for day in by_day for c in columns)
    for r in found:
        week = [row for day in range(r.d - 6, r.d + 1) for row in by_day.get(day, [])]
        check_profile(r, [row[r.column] for row in week])


def test_any_dates_are_profiled_from_stored_days(spark, sf001):
    trips = read_trips(spark, sf001)
    daily = trip_profiles.write_daily_profiles(trips, f"{run_dir(spark, 'test_profiles')}/daily")
    first = daily.agg(F.min("day")).first()[0] + timedelta(days=3)
    last = first + timedelta(days=20)
    inside = [r.fare_amount for r in trips.where(F.col("tpep_pickup_datetime").cast("date").between(first, last)).select("fare_amount").collect()]
    (fare,) = [r for r in trip_profiles.profile_dates(daily, str(first), str(last)).collect() if r.column == "fare_amount"]
    check_profile(fare, inside)


def test_missing_columns_have_counts_only(spark):
    day = "cast('2016-01-01 12:00:00' as timestamp) tpep_pickup_datetime"
    none = [f"cast(null as double) {c}" for c in trip_profiles.WATCHED_COLUMNS]
    path = f"{run_dir(spark, 'test_profiles')}/empty"
    for r in trip_profiles.trailing_profiles(trip_profiles.write_daily_profiles(spark.range(3).selectExpr(day, *none), path)).collect():
        check_profile(r, [None] * 3)
