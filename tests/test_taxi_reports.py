import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurewright.operators.order import global_running_sum
from featurewright.plans import taxi_reports as tr
from featurewright.plans.oracle import reference_sql
from tests.compare import assert_same_rows

CASES = [
    ("trip_zone_assign", "trip_zones_by_pickup_zip"),
    ("borough_trip_counts", "borough_trip_counts"),
    ("payment_summary_transpose", "payment_summary_by_type"),
    ("fare_mean_by_passengers", "fare_mean_by_passenger_count"),
    ("quarter_hour_trip_grid", "quarter_hour_trip_grid"),
    ("trip_time_of_day_window", "trips_around_midnight"),
    ("trip_column_maxima", "trip_column_maxima"),
    ("trip_fare_running_total", "fare_running_total"),
    ("trip_amount_row_cumsum", "trip_amount_row_cumsum"),
    ("trip_amount_squares", "trip_amount_squares"),
    ("zip_fare_chart_series", "top_zips_by_total_fare"),
    ("longest_trips_top", "longest_trips"),
    ("trip_position_slice", "trips_at_positions_1000_to_1999"),
    ("zip_net_flow", "zip_net_flow"),
    ("trip_stats_describe", "trip_column_summary"),
    ("green_trip_cleaning", "twelve_month_clean_trips"),
    ("trip_date_range_scan", "february_trips"),
    ("trip_ingest_quarantine", "trip_delivery_validation"),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_reports_match_reference_sql(spark, sf001, job, sql):
    assert assert_same_rows(getattr(tr, job)(spark, sf001), reference_sql(sql), sf001) > 0


@pytest.mark.parametrize("job, sql", CASES)
def test_reports_match_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(getattr(tr, job)(spark, odd), reference_sql(sql), odd)


def test_running_total_skips_missing(spark):
    rows = [(i, float(v) if v is not None else None) for i, v in enumerate([1, 3, 5, None, 6, 8])]
    df = spark.createDataFrame(rows, "k long, v double")
    df = df.union(spark.createDataFrame([(6, float("nan"))], "k long, v double"))
    from featurewright.functions.numbers import present
    out = global_running_sum(spark, df, ["k"], present("v"), "run", ranges=3)
    got = [r.run if r.v is not None and r.v == r.v else None for r in out.orderBy("k").collect()]
    assert got == [1, 4, 9, None, 15, 23, None]


def test_distinct_daily_within_error(spark, sf001):
    got = tr.trip_distinct_daily_approx(spark, sf001)
    trips = tr.read_trips(spark, sf001)
    exact = trips.groupBy(tr.utc_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.countDistinct("trip_id").alias("exact"), F.count(F.lit(1)).alias("rows_exact"))
    rows = got.join(exact, "pickup_date").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.rows == r.rows_exact
        assert r.approx_trips >= 1 and abs(r.approx_trips - r.exact) <= 0.05 * r.exact


def test_fare_quantiles_rank_error(spark, sf001):
    got = {r.zip: r for r in tr.fare_quantiles_approx(spark, sf001).collect()}
    fares = tr.trips_once(spark, sf001, ["pickup_zip", "fare_amount"]).where("pickup_zip is not null and fare_amount is not null and not isnan(fare_amount)")
    per = {}
    for r in fares.collect():
        per.setdefault(r.pickup_zip, []).append(r.fare_amount)
    assert set(per) == set(got)
    for z, vals in per.items():
        vals.sort()
        n = len(vals)
        r = got[z]
        assert r.n == n and r.p05 <= r.p50 <= r.p95
        for p, q in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo = vals.index(q)
            hi = n - 1 - vals[::-1].index(q)
            target = p * n
            assert min(abs(k - target) for k in range(lo, hi + 2)) <= 0.01 * n + 1


def test_seeded_sample_is_stable_and_seed_dependent(spark, sf001):
    ids = tr.read_trips(spark, sf001).select("trip_id").distinct()
    a = {r.trip_id for r in tr.seeded_sample(ids, "trip_id", 1000, 123).collect()}
    b = {r.trip_id for r in tr.seeded_sample(ids.repartition(5), "trip_id", 1000, 123).collect()}
    c = {r.trip_id for r in tr.seeded_sample(ids, "trip_id", 1000, 7).collect()}
    assert a == b and len(a) == 1000 and a != c
    assert {r.trip_id for r in tr.trip_seeded_sample(spark, sf001).collect()} == a


def test_fare_by_passengers_sql_equals_frame(spark, sf001):
    sql_rows = tr.fare_mean_by_passengers(spark, sf001).collect()
    frame_rows = tr.fare_by_passengers_frame(tr.read_trips(spark, sf001)).collect()
    assert [tuple(r) for r in sql_rows] == [tuple(r) for r in frame_rows]


def test_date_range_scan_prunes_partitions(spark, sf001):
    df = tr.trip_date_range_scan(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_date" in plan


def test_monthly_ranges_clamp_to_month_end():
    rs = tr.monthly_ranges(dt.date(2016, 1, 1), dt.date(2016, 1, 31), 12)
    assert rs[1] == (dt.date(2016, 2, 1), dt.date(2016, 2, 29))
    assert rs[3] == (dt.date(2016, 4, 1), dt.date(2016, 4, 30))


def test_heavy_leading_value_is_split_across_buckets(spark):
    from featurewright.operators.order import global_position, in_ranges

    # A third of the rows share one leading key; the tie key tells them apart.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long")
    sizes = in_ranges(spark, df, ["k", "t"], 8).groupBy("_range").count().collect()
    assert max(r["count"] for r in sizes) < 1000
    pos = global_position(spark, df, ["k", "t"], ranges=8).collect()
    expect = {kt: i for i, kt in enumerate(sorted(rows))}
    assert all(expect[(r.k, r.t)] == r.position for r in pos)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_payment_area_matches_reference_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(tr.trip_daily_payment_area(spark, d), reference_sql("daily_payment_area"), d)


def test_scatter_sample_is_bounded_and_complete(spark, sf001):
    rows = tr.trip_fare_distance_scatter(spark, sf001).collect()
    assert len(rows) == 1000 == len({r.trip_id for r in rows})
    assert all(r.trip_distance == r.trip_distance and r.fare_amount == r.fare_amount for r in rows)


def test_seeded_sample_matches_reference_sql(spark, sf001):
    assert_same_rows(tr.trip_seeded_sample(spark, sf001), reference_sql("seeded_trip_sample"), sf001)


def test_scatter_sample_matches_reference_sql(spark, sf001):
    assert_same_rows(tr.trip_fare_distance_scatter(spark, sf001), reference_sql("fare_distance_sample"), sf001)
