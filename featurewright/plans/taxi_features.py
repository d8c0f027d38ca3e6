"""Taxi feature-store jobs: build, merge, overwrite, backfill and refresh the
pickup and dropoff feature tables, and assemble fare training sets from them.

Pickup features: mean fare and trip count per pickup zip over one-hour windows
starting every 15 minutes.  Dropoff features: trip count per dropoff zip over
30-minute windows, with a weekend flag read from the window end in New York
time.  Both tables are keyed by ``(zip, ts)`` (``ts`` = window end, epoch
seconds) and partitioned by the window end's month ``yyyy_mm``.

Every run writes below its own folder in the session's shared checkpoint
directory and returns a DataFrame read back from the files it wrote.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.time import ceil_epoch, floor_epoch
from featurewright.operators.dedup import first_delivery
from featurewright.operators.lookup import FeatureLookup, TrainingSetRecipe, training_set
from featurewright.operators.timeseries import day_bounds, dropoff_features, filter_time_range, pickup_features
from featurewright.session import run_dir, write_text
from featurewright.sources.feature_table import (
    FeatureTable,
    create_feature_table,
    load_feature_table,
    read_features,
    write_features,
)
from featurewright.sources.taxi import read_trips

PICKUP_TABLE = "taxi_features.trip_pickup_features"
DROPOFF_TABLE = "taxi_features.trip_dropoff_features"
PICKUP_DESCRIPTION = "Taxi fare mean and trip count per pickup zip, 1-hour windows every 15 minutes"
DROPOFF_DESCRIPTION = "Taxi trip count per dropoff zip, 30-minute windows, with weekend flag"

PICKUP_FEATURES = ("mean_fare_window_1h_pickup_zip", "count_trips_window_1h_pickup_zip")
DROPOFF_FEATURES = ("count_trips_window_30m_dropoff_zip", "dropoff_is_weekend")


def unique_trips(spark: SparkSession, data_dir: str, columns, ts: str | None = None, start=None, end=None) -> DataFrame:
    """Trips in ``[start, end)`` on ``ts``, one row per trip_id (first delivery)."""
    trips = filter_time_range(read_trips(spark, data_dir), ts, start, end)
    return first_delivery(trips, "trip_id", "ingested_at", columns)


def pickup_features_between(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    trips = unique_trips(
        spark, data_dir, ["tpep_pickup_datetime", "pickup_zip", "fare_amount"], "tpep_pickup_datetime", start, end
    )
    return pickup_features(trips)


def dropoff_features_between(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    trips = unique_trips(
        spark, data_dir, ["tpep_dropoff_datetime", "dropoff_zip"], "tpep_dropoff_datetime", start, end
    )
    return dropoff_features(trips)


def create_pickup_table(spark: SparkSession, root: str, features: DataFrame) -> FeatureTable:
    return create_feature_table(
        spark, PICKUP_TABLE, f"{root}/trip_pickup_features", ["zip", "ts"], features, ["yyyy_mm"], PICKUP_DESCRIPTION
    )


def create_dropoff_table(spark: SparkSession, root: str, features: DataFrame) -> FeatureTable:
    return create_feature_table(
        spark, DROPOFF_TABLE, f"{root}/trip_dropoff_features", ["zip", "ts"], features, ["yyyy_mm"], DROPOFF_DESCRIPTION
    )


# Batch bounds are half-open and end on the last day of each month at 00:00,
# so the final day of January and February is not included.
JANUARY = ("2016-01-01", "2016-01-31")
FEBRUARY = ("2016-02-01", "2016-02-29")
MARCH_WHOLE = ("2016-03-01", "2016-04-01")
BACKFILL_MONTHS = (("2016-01-01", "2016-02-01"), ("2016-02-01", "2016-03-01"), ("2016-03-01", "2016-04-01"))


def build_january_tables(spark: SparkSession, data_dir: str, root: str) -> tuple[FeatureTable, FeatureTable]:
    pickup = create_pickup_table(spark, root, pickup_features_between(spark, data_dir, *JANUARY))
    dropoff = create_dropoff_table(spark, root, dropoff_features_between(spark, data_dir, *JANUARY))
    return pickup, dropoff


def pickup_feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the month-partitioned pickup feature table from January 2016 trips."""
    root = run_dir(spark, "pickup_feature_table_build")
    table = create_pickup_table(spark, root, pickup_features_between(spark, data_dir, *JANUARY))
    return read_features(spark, table)


def dropoff_feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the month-partitioned dropoff feature table from January 2016 trips."""
    root = run_dir(spark, "dropoff_feature_table_build")
    table = create_dropoff_table(spark, root, dropoff_features_between(spark, data_dir, *JANUARY))
    return read_features(spark, table)


def pickup_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert February 2016 pickup features into the January table by (zip, ts)."""
    root = run_dir(spark, "pickup_feature_merge")
    table = create_pickup_table(spark, root, pickup_features_between(spark, data_dir, *JANUARY))
    write_features(spark, table, pickup_features_between(spark, data_dir, *FEBRUARY), mode="merge")
    return read_features(spark, table)


def dropoff_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert February 2016 dropoff features into the January table by (zip, ts)."""
    root = run_dir(spark, "dropoff_feature_merge")
    table = create_dropoff_table(spark, root, dropoff_features_between(spark, data_dir, *JANUARY))
    write_features(spark, table, dropoff_features_between(spark, data_dir, *FEBRUARY), mode="merge")
    return read_features(spark, table)


def pickup_feature_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the whole pickup table with features of all of March 2016."""
    root = run_dir(spark, "pickup_feature_overwrite")
    table = create_pickup_table(spark, root, pickup_features_between(spark, data_dir, *JANUARY))
    write_features(spark, table, pickup_features_between(spark, data_dir, *MARCH_WHOLE), mode="overwrite")
    return read_features(spark, table)


def backfill_month(spark: SparkSession, data_dir: str, table: FeatureTable, start, end) -> FeatureTable:
    """One backfill step: merge the features of trips in ``[start, end)``; safe to rerun alone."""
    return write_features(spark, table, pickup_features_between(spark, data_dir, start, end), mode="merge")


def pickup_feature_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pickup table month by month, January to March 2016, one merge per month."""
    root = run_dir(spark, "pickup_feature_monthly_backfill")
    first_start, first_end = BACKFILL_MONTHS[0]
    table = create_pickup_table(spark, root, pickup_features_between(spark, data_dir, first_start, first_end))
    for start, end in BACKFILL_MONTHS[1:]:
        backfill_month(spark, data_dir, table, start, end)
    return read_features(spark, table)


def refresh_pickup_day(spark: SparkSession, data_dir: str, table_path: str, run_date) -> DataFrame:
    """Recompute every pickup window ending in the day before ``run_date`` and merge it.

    Windows ending in ``(run_date - 1 day, run_date]`` are computed from all trips
    inside each whole window (so trips from before the day are read too) and
    merged into the table at ``table_path``.  Raises ``FileNotFoundError`` when
    the table does not exist.  Returns the rows written.
    """
    table = load_feature_table(spark, table_path)
    day_start, day_end = day_bounds(run_date)
    first_end = day_start + dt.timedelta(minutes=15)
    scan_start = first_end - dt.timedelta(hours=1)
    features = pickup_features_between(spark, data_dir, scan_start, day_end)
    lo = int(day_start.timestamp())
    hi = int(day_end.timestamp())
    rows = features.where((F.col("ts") > F.lit(lo)) & (F.col("ts") <= F.lit(hi)))
    write_features(spark, table, rows, mode="merge")
    keys = rows.select("zip", "ts")
    return read_features(spark, table).join(keys, ["zip", "ts"], "left_semi")


def pickup_feature_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refresh for run date 2016-02-15 against a freshly built January table."""
    root = run_dir(spark, "pickup_feature_daily_refresh")
    table = create_pickup_table(spark, root, pickup_features_between(spark, data_dir, *JANUARY))
    return refresh_pickup_day(spark, data_dir, table.path, "2016-02-15")


def fare_lookups(pickup: FeatureTable, dropoff: FeatureTable) -> list[FeatureLookup]:
    return [
        FeatureLookup(pickup.path, PICKUP_FEATURES, ("pickup_zip", "rounded_pickup_datetime")),
        FeatureLookup(dropoff.path, DROPOFF_FEATURES, ("dropoff_zip", "rounded_dropoff_datetime")),
    ]


TRIP_COLUMNS = ("trip_distance", "pickup_zip", "dropoff_zip", "fare_amount")
TRAINING_COLUMNS = ("trip_id",) + TRIP_COLUMNS + PICKUP_FEATURES + DROPOFF_FEATURES


def rounded_trips(spark: SparkSession, data_dir: str, direction: str = "up") -> DataFrame:
    """Distinct trips with their pickup and dropoff times rounded to the lookup grid."""
    trips = unique_trips(
        spark, data_dir, ["tpep_pickup_datetime", "tpep_dropoff_datetime", *TRIP_COLUMNS]
    )
    rnd = ceil_epoch if direction == "up" else floor_epoch
    return trips.select(
        "trip_id",
        *TRIP_COLUMNS,
        rnd("tpep_pickup_datetime", 15).cast("int").alias("rounded_pickup_datetime"),
        rnd("tpep_dropoff_datetime", 30).cast("int").alias("rounded_dropoff_datetime"),
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
    )


def build_all_trip_tables(spark: SparkSession, data_dir: str, root: str) -> tuple[FeatureTable, FeatureTable]:
    pickup = create_pickup_table(spark, root, pickup_features_between(spark, data_dir))
    dropoff = create_dropoff_table(spark, root, dropoff_features_between(spark, data_dir))
    return pickup, dropoff


EXCLUDED = ("rounded_pickup_datetime", "rounded_dropoff_datetime", "tpep_pickup_datetime", "tpep_dropoff_datetime")


def fare_training_rows(
    spark: SparkSession, data_dir: str, pickup: FeatureTable, dropoff: FeatureTable, direction: str = "up"
) -> tuple[DataFrame, TrainingSetRecipe]:
    df, recipe = training_set(
        spark, rounded_trips(spark, data_dir, direction), fare_lookups(pickup, dropoff), "fare_amount", EXCLUDED
    )
    return df.select(*TRAINING_COLUMNS), recipe


def _training_set_job(spark: SparkSession, data_dir: str, job: str, direction: str) -> DataFrame:
    root = run_dir(spark, job)
    pickup, dropoff = build_all_trip_tables(spark, data_dir, root)
    df, recipe = fare_training_rows(spark, data_dir, pickup, dropoff, direction)
    write_text(spark, f"{root}/training_set_recipe.json", recipe.to_json())
    return df


def fare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip with window features looked up at its times rounded **up**.

    Rounding up is the workflow's original keying: the looked-up window may hold
    the trip itself (see ``fare_training_set_floor`` for the leak-free form).
    """
    return _training_set_job(spark, data_dir, "fare_training_set", "up")


def fare_training_set_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free training set: window features end at or before the trip's times."""
    return _training_set_job(spark, data_dir, "fare_training_set_floor", "down")


WEEKEND_RIDES_SQL = """
SELECT CAST(SUM(count_trips_window_30m_dropoff_zip) AS BIGINT) AS num_rides, dropoff_is_weekend
FROM {table}
WHERE dropoff_is_weekend IS NOT NULL
GROUP BY dropoff_is_weekend
"""


def weekend_ride_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst SQL over the dropoff feature table: rides in weekend vs weekday windows."""
    root = run_dir(spark, "weekend_ride_totals")
    table = create_dropoff_table(spark, root, dropoff_features_between(spark, data_dir))
    return spark.sql(WEEKEND_RIDES_SQL.format(table=table.name))


def main(argv=None) -> int:
    """Scheduled entry point: ``python -m featurewright.plans.taxi_features daily-refresh``."""
    parser = argparse.ArgumentParser(prog="featurewright.plans.taxi_features")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("daily-refresh", help="recompute and merge the windows ending on the day before run-date")
    refresh.add_argument("--data-dir", required=True, help="folder holding taxi_trips.parquet")
    refresh.add_argument("--table", required=True, help="folder of the pickup feature table")
    refresh.add_argument("--run-date", required=True, help="YYYY-MM-DD (UTC)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("pickup-feature-daily-refresh").getOrCreate()
    try:
        rows = refresh_pickup_day(spark, args.data_dir, args.table, args.run_date)
        print(f"merged {rows.count()} pickup feature rows for windows ending before {args.run_date}")
    except FileNotFoundError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
