import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurewright.functions.time import ceil_epoch, floor_epoch, is_weekend_local, month_id
from featurewright.operators.dedup import first_delivery
from featurewright.operators.timeseries import dropoff_features, pickup_features
from featurewright.plans import taxi_features as tf
from featurewright.session import run_dir
from featurewright.sources.feature_table import (
    FeatureTableError,
    create_feature_table,
    read_features,
    write_features,
)

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_ceil_and_floor_on_boundaries(spark):
    rows = [(ts(2016, 1, 1, 10, 0, 0),), (ts(2016, 1, 1, 10, 0, 0, 1),), (ts(2016, 1, 1, 10, 59, 59),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = df.select(ceil_epoch("t", 15).alias("c"), floor_epoch("t", 15).alias("f")).collect()
    base = int(ts(2016, 1, 1, 10).timestamp())
    assert [r.c for r in got] == [base, base + 900, base + 3600, None]
    assert [r.f for r in got] == [base, base, base + 2700, None]


def test_weekend_flag_uses_new_york_time(spark):
    df = spark.createDataFrame([(ts(2024, 1, 6, 4, 30),), (ts(2024, 1, 6, 5, 0),)], "t timestamp")
    assert [r.w for r in df.select(is_weekend_local("t").alias("w")).collect()] == [0, 1]


def test_month_of_window_end(spark):
    df = spark.createDataFrame([(ts(2016, 2, 1, 0, 0),), (ts(2016, 1, 31, 23, 59),)], "t timestamp")
    assert [r.m for r in df.select(month_id("t").alias("m")).collect()] == ["2016-02", "2016-01"]


def test_sliding_windows_of_one_trip(spark):
    trips = spark.createDataFrame([(7, ts(2016, 1, 1, 10, 7), 10.0)], "pickup_zip int, tpep_pickup_datetime timestamp, fare_amount double")
    ends = sorted(r.ts for r in pickup_features(trips).collect())
    base = int(ts(2016, 1, 1, 10, 15).timestamp())
    assert ends == [base, base + 900, base + 1800, base + 2700]


def test_trip_on_boundary_is_not_in_window_ending_there(spark):
    trips = spark.createDataFrame([(7, ts(2016, 1, 1, 10, 0), 10.0)], "pickup_zip int, tpep_pickup_datetime timestamp, fare_amount double")
    ends = {r.ts for r in pickup_features(trips).collect()}
    assert int(ts(2016, 1, 1, 10).timestamp()) not in ends


def test_tumbling_month_follows_window_end(spark):
    trips = spark.createDataFrame([(3, ts(2016, 1, 31, 23, 45))], "dropoff_zip int, tpep_dropoff_datetime timestamp")
    row = dropoff_features(trips).first()
    assert row.yyyy_mm == "2016-02"


def test_first_delivery_keeps_earliest_arrival(spark):
    rows = [
        (1, ts(2016, 1, 2), 5.0),
        (1, ts(2016, 1, 1), 4.0),
        (1, ts(2016, 1, 1), 4.0),  # exact repeat
        (2, ts(2016, 1, 3), None),
    ]
    df = spark.createDataFrame(rows, "trip_id long, ingested_at timestamp, fare_amount double")
    got = sorted((r.trip_id, r.fare_amount) for r in first_delivery(df, columns=["fare_amount"]).collect())
    assert got == [(1, 4.0), (2, None)]


def test_merge_is_an_idempotent_upsert(spark):
    root = run_dir(spark, "test_merge")
    schema = "k string, v int, p string"
    table = create_feature_table(
        spark, "test_db.kv", f"{root}/kv", ["k"], spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], schema), ["p"]
    )
    update = spark.createDataFrame([("b", 3, "y"), ("c", 4, "z")], schema)
    for _ in range(2):
        write_features(spark, table, update, mode="merge")
        got = sorted((r.k, r.v) for r in read_features(spark, table).collect())
        assert got == [("a", 1), ("b", 3), ("c", 4)]
    assert spark.sql("SELECT count(*) AS n FROM test_db.kv").first().n == 3


def test_create_rejects_repeated_and_null_keys(spark):
    root = run_dir(spark, "test_reject")
    bad = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(FeatureTableError):
        create_feature_table(spark, "test_db.bad", f"{root}/bad", ["k"], bad)
    nulls = spark.createDataFrame([(None, 1)], "k string, v int")
    with pytest.raises(FeatureTableError):
        create_feature_table(spark, "test_db.bad2", f"{root}/bad2", ["k"], nulls)


def test_overwrite_replaces_every_partition(spark):
    root = run_dir(spark, "test_overwrite")
    schema = "k string, v int, p string"
    table = create_feature_table(
        spark, "test_db.ow", f"{root}/ow", ["k"], spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], schema), ["p"]
    )
    write_features(spark, table, spark.createDataFrame([("c", 3, "z")], schema), mode="overwrite")
    assert [(r.k, r.v) for r in read_features(spark, table).collect()] == [("c", 3)]


def test_daily_refresh_fails_without_table(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        tf.refresh_pickup_day(spark, sf001, str(tmp_path / "missing"), "2016-02-15")
    assert tf.main(["daily-refresh", "--data-dir", sf001, "--table", str(tmp_path / "missing"), "--run-date", "2016-02-15"]) == 1
