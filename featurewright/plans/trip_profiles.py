"""Watching the trip feed: daily column profiles, stored once, and the weeks made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.time import utc_date
from featurewright.operators.sketches import column_sketches, merged_profile
from featurewright.session import run_dir
from featurewright.sources.taxi import read_trips

WATCHED_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount")
WEEK = 7


def write_daily_profiles(trips: DataFrame, path: str) -> DataFrame:
    """Store one profile for each pickup date (UTC) and watched column of all delivered rows."""
    dated = trips.select(utc_date("tpep_pickup_datetime").alias("day"), *WATCHED_COLUMNS)
    column_sketches(dated, ["day"], WATCHED_COLUMNS).write.mode("errorifexists").parquet(path)
    return trips.sparkSession.read.parquet(path)


def profile_dates(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Profile of every watched column over the dates from ``first`` to ``last``, from stored profiles alone."""
    return merged_profile(daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))), [])


def trailing_profiles(daily: DataFrame, days: int = WEEK) -> DataFrame:
    """For each stored date, the profile of the ``days`` dates that end with it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reached = daily.withColumn("_ahead", ahead).withColumn("day", F.date_add("day", F.col("_ahead"))).drop("_ahead")
    return merged_profile(reached.join(daily.select("day").distinct(), "day", "left_semi"), ["day"])


def trip_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's profile of the last seven days of every numeric trip column."""
    path = f"{run_dir(spark, 'trip_weekly_profile')}/daily"
    return trailing_profiles(write_daily_profiles(read_trips(spark, data_dir), path))
