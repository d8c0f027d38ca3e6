"""Declared schemas of the raw taxi tables and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from featurewright.session import table_path

TAXI_TRIPS_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("tpep_pickup_datetime", TimestampType()),
        StructField("tpep_dropoff_datetime", TimestampType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("pickup_zip", IntegerType()),
        StructField("dropoff_zip", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("payment_type", StringType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

ZIP_ZONES_SCHEMA = StructType(
    [
        StructField("zip", IntegerType()),
        StructField("borough", StringType()),
        StructField("zone_name", StringType()),
        StructField("center_lat", DoubleType()),
        StructField("center_lon", DoubleType()),
    ]
)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip deliveries, read with the declared schema (no inference)."""
    return spark.read.schema(TAXI_TRIPS_SCHEMA).parquet(table_path(data_dir, "taxi_trips"))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ZIP_ZONES_SCHEMA).parquet(table_path(data_dir, "zip_zones"))
