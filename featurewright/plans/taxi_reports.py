"""Taxi trip reports: joins to the zone table, summaries, orderings, samples,
time filters, cleaning for regression training and raw-ingest validation.

Unless a job profiles the raw table, trips are first collapsed to one row per
``trip_id`` (its first delivery), because the feed repeats and re-delivers
trips.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from featurewright.functions.hashing import unit_hash
from featurewright.functions.numbers import present
from featurewright.functions.time import (
    ceil_epoch,
    is_weekend_local,
    month_id,
    month_id_of_epoch_seconds,
    utc_date,
)
from featurewright.operators.dedup import first_delivery
from featurewright.operators.order import global_running_sum, materialize
from featurewright.operators.quantiles import exact_quantiles
from featurewright.operators.timeseries import between_time
from featurewright.session import run_dir
from featurewright.sources.taxi import TAXI_TRIPS_SCHEMA, read_trips, read_zones


def trips_once(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return first_delivery(read_trips(spark, data_dir), "trip_id", "ingested_at", columns)


def trip_zone_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip with the zone name and borough of its pickup zip (NULL when unmatched)."""
    trips = trips_once(spark, data_dir, ["pickup_zip"])
    zones = read_zones(spark, data_dir).select("zip", "zone_name", "borough")
    joined = trips.join(zones, trips["pickup_zip"] == zones["zip"], "left")
    return joined.select("trip_id", "pickup_zip", "zone_name", "borough")


def borough_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per borough of the pickup zip; unknown zips drop out."""
    trips = trips_once(spark, data_dir, ["pickup_zip", "fare_amount"])
    zones = read_zones(spark, data_dir).select("zip", "borough")
    joined = trips.join(zones, trips["pickup_zip"] == zones["zip"], "inner")
    return (
        joined.groupBy("borough")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(present("fare_amount")).alias("avg_fare"))
        .orderBy("borough")
    )


# Canonical payment types and the output column of each; anything else is 'other'.
PAYMENT_TYPES = {"credit": "credit", "cash": "cash", "no charge": "no_charge", "dispute": "dispute"}


def payment_summary_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean tip per payment type, transposed: metrics as rows."""
    trips = trips_once(spark, data_dir, ["payment_type", "fare_amount", "tip_amount"])
    per_type = trips.groupBy(payment_kind().alias("kind")).agg(
        F.count(F.lit(1)).cast("double").alias("trips"),
        F.avg(present("fare_amount")).alias("avg_fare"),
        F.avg(present("tip_amount")).alias("avg_tip"),
    )
    long = per_type.unpivot("kind", ["trips", "avg_fare", "avg_tip"], "metric", "value")
    columns = list(PAYMENT_TYPES.values()) + ["other"]
    wide = long.groupBy("metric").pivot("kind", columns).agg(F.first("value"))
    absent = F.when(F.col("metric") == "trips", 0.0)
    return wide.select("metric", *[F.coalesce(F.col(c).cast("double"), absent).alias(c) for c in columns])


FARE_BY_PASSENGERS_SQL = """
SELECT passenger_count, CAST(avg(try_cast(fare_amount AS DECIMAL(38, 18))) AS DOUBLE) AS avg_fare, count(*) AS trips
FROM (
  SELECT trip_id,
         min_by(passenger_count, ingested_at) AS passenger_count,
         min_by(fare_amount, ingested_at) AS fare_amount
  FROM {table}
  GROUP BY trip_id
)
GROUP BY passenger_count
ORDER BY passenger_count ASC NULLS FIRST
"""


def register_trips(spark: SparkSession, data_dir: str, database: str, root: str) -> str:
    """Register the raw trip files as an external table, convert them to a
    columnar table in ``root`` and register that; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    raw = f"`{database}`.`trips_raw`"
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TAXI_TRIPS_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {raw} ({cols}) USING parquet LOCATION '{data_dir.rstrip('/')}/taxi_trips.parquet'")
    converted = f"`{database}`.`trips`"
    spark.sql(f"DROP TABLE IF EXISTS {converted}")
    spark.sql(f"CREATE TABLE {converted} USING parquet LOCATION '{root}/trips' AS SELECT * FROM {raw}")
    return converted


def exact_mean(c: str):
    """Mean computed with an exact decimal sum, so it does not depend on row order."""
    return F.avg(F.col(c).try_cast("decimal(38,18)")).cast("double")


def fare_by_passengers_frame(trips: DataFrame) -> DataFrame:
    """The DataFrame form of the fare-per-passenger-count query."""
    once = first_delivery(trips, "trip_id", "ingested_at", ["passenger_count", "fare_amount"])
    return (
        once.groupBy("passenger_count")
        .agg(exact_mean("fare_amount").alias("avg_fare"), F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("passenger_count").asc_nulls_first())
    )


def fare_mean_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per passenger count from SQL over the registered columnar table."""
    name = register_trips(spark, data_dir, "taxi_sql", run_dir(spark, "fare_mean_by_passengers"))
    return spark.sql(FARE_BY_PASSENGERS_SQL.format(table=name))


def quarter_hour_trip_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 15-minute slot end from the first to the last pickup, with trip counts (0 if none)."""
    trips = trips_once(spark, data_dir, ["tpep_pickup_datetime"])
    slots = trips.select(ceil_epoch("tpep_pickup_datetime", 15).alias("slot"))
    counts = slots.groupBy("slot").agg(F.count(F.lit(1)).alias("trips"))
    span = counts.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "ts int, slot_end timestamp, yyyy_mm string, is_weekend int, trips bigint")
    step = 900
    grid = spark.range(span["lo"], span["hi"] + 1, step).withColumnRenamed("id", "slot")
    joined = grid.join(counts, "slot", "left")
    slot_end = F.timestamp_seconds(F.col("slot"))
    return joined.select(
        F.col("slot").cast("int").alias("ts"),
        slot_end.alias("slot_end"),
        month_id_of_epoch_seconds(F.col("slot")).alias("yyyy_mm"),
        is_weekend_local(slot_end).alias("is_weekend"),
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
    )


def trip_time_of_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up between 23:45 and 00:15 (UTC, inclusive) on any date."""
    trips = trips_once(spark, data_dir, ["tpep_pickup_datetime"])
    return between_time(trips, "tpep_pickup_datetime", dt.time(23, 45), dt.time(0, 15)).select(
        "trip_id", "tpep_pickup_datetime"
    )


def trip_column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global maximum of each numeric trip column; NULL and NaN ignored."""
    trips = read_trips(spark, data_dir)
    return trips.agg(
        F.max("passenger_count").alias("max_passenger_count"),
        *[F.max(present(c)).alias(f"max_{c}") for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount")],
    )


def trip_fare_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running fare total in pickup order over the whole table; a missing fare shows NULL."""
    trips = trips_once(spark, data_dir, ["tpep_pickup_datetime", "fare_amount"])
    # Written first: finding the ranges and dealing the rows both read them.
    trips = materialize(spark, trips, "trip_fare_running_total")
    fare = present("fare_amount")
    res = global_running_sum(spark, trips, ["tpep_pickup_datetime", "trip_id"], fare, "running", position="position")
    return res.select("trip_id", "position", F.when(fare.isNotNull(), F.col("running")).alias("running_fare"))


def trip_amount_row_cumsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total across fare, tip and total of each trip."""
    trips = trips_once(spark, data_dir, ["fare_amount", "tip_amount", "total_amount"])
    cols = ["fare_amount", "tip_amount", "total_amount"]
    names = ["cum_fare", "cum_tip", "cum_total"]
    out, acc = [F.col("trip_id")], None
    for c, name in zip(cols, names):
        v = present(c)
        acc = F.coalesce(v, F.lit(0.0)) if acc is None else acc + F.coalesce(v, F.lit(0.0))
        out.append(F.when(v.isNotNull(), acc).alias(name))
    return trips.select(*out)


def trip_amount_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square of distance, fare and tip of each trip; a missing input gives NULL."""
    cols = ["trip_distance", "fare_amount", "tip_amount"]
    trips = trips_once(spark, data_dir, cols)
    return trips.select("trip_id", *[F.pow(present(c), 2).alias(f"{c}_sq") for c in cols])


def zip_fare_chart_series(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Ten pickup zips with the largest total fare and each one's share of all fares."""
    trips = trips_once(spark, data_dir, ["pickup_zip", "fare_amount"])
    fare = present("fare_amount")
    counted = trips.where(F.col("pickup_zip").isNotNull() & fare.isNotNull())
    per_zip = counted.groupBy(F.col("pickup_zip").alias("zip")).agg(
        F.sum("fare_amount").alias("total_fare"), F.count(F.lit(1)).alias("trips")
    )
    grand = per_zip.agg(F.sum("total_fare").alias("g")).first()["g"]
    leaders = per_zip.orderBy(F.col("total_fare").desc(), F.col("zip").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("total_fare").desc(), F.col("zip").asc()))
    return leaders.select(
        rank.cast("int").alias("rank"),
        "zip",
        "total_fare",
        (F.col("total_fare") / F.lit(grand)).alias("share"),
        "trips",
    )


def longest_trips_top(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The longest trips by distance (NULL and NaN last), ties by trip id."""
    trips = trips_once(spark, data_dir, ["trip_distance", "fare_amount", "tpep_pickup_datetime"])
    order = [present("trip_distance").desc_nulls_last(), F.col("trip_id").asc()]
    leaders = trips.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "trip_id",
        "trip_distance",
        "fare_amount",
        "tpep_pickup_datetime",
    )


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows without replacement, chosen by a seeded hash of ``key``.

    Every key is equally likely; the choice depends only on the seed and the
    keys, not on partitioning or row order.  Runs as a distributed top-n.
    """
    return df.orderBy(unit_hash(seed, key), F.col(key)).limit(n)


def trip_seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of 1,000 distinct trips (seed 123)."""
    ids = read_trips(spark, data_dir).select("trip_id").distinct()
    return seeded_sample(ids, "trip_id", 1000, 123)


def trip_position_slice(spark: SparkSession, data_dir: str, start: int = 1000, stop: int = 2000) -> DataFrame:
    """Trips at 0-based positions ``[start, stop)`` of pickup-time order.

    The first ``stop`` trips are found with a distributed top-n, which is the
    same set a whole-table numbering would give them.
    """
    trips = trips_once(spark, data_dir, ["tpep_pickup_datetime"])
    order = [F.col("tpep_pickup_datetime").asc(), F.col("trip_id").asc()]
    head = trips.orderBy(*order).limit(stop)
    numbered = head.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("long").alias("position"),
        "trip_id",
        "tpep_pickup_datetime",
    )
    return numbered.where(F.col("position") >= start)


def zip_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and net flow per zip; a one-sided zip has NULL net."""
    trips = trips_once(spark, data_dir, ["pickup_zip", "dropoff_zip"])
    pickups = trips.where(F.col("pickup_zip").isNotNull()).groupBy(F.col("pickup_zip").alias("zip")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    dropoffs = trips.where(F.col("dropoff_zip").isNotNull()).groupBy(F.col("dropoff_zip").alias("zip")).agg(
        F.count(F.lit(1)).alias("dropoffs")
    )
    joined = pickups.join(dropoffs, "zip", "full")
    return joined.select("zip", "pickups", "dropoffs", (F.col("pickups") - F.col("dropoffs")).alias("net"))


DESCRIBED = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount")


def describe_columns(df: DataFrame, columns) -> DataFrame:
    """count, mean, sample stddev, min, exact quartiles and max per column (NaN ignored)."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), present(F.col(c).cast("double")).alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column", "cell.value")
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    names = F.array(*[F.lit(c) for c in columns])
    every = long.sparkSession.range(1).select(F.explode(names).alias("column"))
    out = every.join(moments, "column", "left").join(quarts, "column", "left")
    return out.select(
        "column",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def trip_stats_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles for the numeric trip columns (raw rows)."""
    return describe_columns(read_trips(spark, data_dir), DESCRIBED)


def trip_distinct_daily_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trips (HyperLogLog++, relative sd ``rsd``) and exact rows per pickup date."""
    trips = read_trips(spark, data_dir)
    return trips.groupBy(utc_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.approx_count_distinct("trip_id", rsd).cast("double").alias("approx_trips"),
        F.count(F.lit(1)).alias("rows"),
    )


def fare_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile fare per pickup zip (rank error 1/accuracy)."""
    trips = trips_once(spark, data_dir, ["pickup_zip", "fare_amount"])
    fare = present("fare_amount")
    rows = trips.where(F.col("pickup_zip").isNotNull() & fare.isNotNull())
    agg = rows.groupBy(F.col("pickup_zip").alias("zip")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fare_amount", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("zip", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def _add_months(d: dt.date, k: int) -> dt.date:
    y, m = divmod(d.month - 1 + k, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def monthly_ranges(first: dt.date, last: dt.date, months: int) -> list[tuple[dt.date, dt.date]]:
    """``[first + k months, last + k months]`` for k < months, clamped to month ends."""
    return [(_add_months(first, k), _add_months(last, k)) for k in range(months)]


def gather_date_ranges(df: DataFrame, ts: str, ranges) -> DataFrame:
    """Rows whose UTC date of ``ts`` lies in any of the inclusive date ranges (one scan)."""
    cond = F.lit(False)
    for lo, hi in ranges:
        start = dt.datetime(lo.year, lo.month, lo.day, tzinfo=dt.timezone.utc)
        end = dt.datetime(hi.year, hi.month, hi.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        cond = cond | (
            (F.col(ts) >= F.timestamp_micros(F.lit(int(start.timestamp()) * 1_000_000)))
            & (F.col(ts) < F.timestamp_micros(F.lit(int(end.timestamp()) * 1_000_000)))
        )
    return df.where(cond)


def green_trip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly ranges of trips, anomalies removed, reduced to the regression columns."""
    ranges = monthly_ranges(dt.date(2016, 1, 1), dt.date(2016, 1, 31), 12)
    raw = gather_date_ranges(read_trips(spark, data_dir), "tpep_pickup_datetime", ranges)
    cols = ["tpep_pickup_datetime", "passenger_count", "trip_distance", "total_amount",
            "pickup_latitude", "pickup_longitude"]
    trips = first_delivery(raw, "trip_id", "ingested_at", cols)
    lat, lon, dist = present("pickup_latitude"), present("pickup_longitude"), present("trip_distance")
    kept = trips.where(
        lat.between(40.53, 40.88)
        & lon.between(-74.09, -73.72)
        & (dist >= 0.25)
        & (dist < 31)
        & (F.col("passenger_count") > 0)
        & (present("total_amount") > 0)
    )
    return kept.select("trip_id", "tpep_pickup_datetime", "passenger_count", "trip_distance", "total_amount")


def write_by_pickup_date(df: DataFrame, path: str) -> None:
    """Store trips partitioned by UTC pickup date."""
    df.withColumn("pickup_date", utc_date("tpep_pickup_datetime")).write.mode("errorifexists").partitionBy(
        "pickup_date"
    ).parquet(path)


def scan_pickup_dates(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of a pickup-date-partitioned store from ``first`` to ``last`` inclusive.

    The predicate is on the partition column, so only those folders are listed and read.
    """
    schema = StructType(TAXI_TRIPS_SCHEMA.fields + [StructField("pickup_date", DateType())])
    stored = spark.read.schema(schema).parquet(path)
    return stored.where(F.col("pickup_date").between(F.lit(first), F.lit(last))).drop("pickup_date")


def trip_date_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2016 read from trips stored partitioned by pickup date."""
    path = f"{run_dir(spark, 'trip_date_range_scan')}/trips_by_date"
    write_by_pickup_date(read_trips(spark, data_dir), path)
    return scan_pickup_dates(spark, path, dt.date(2016, 2, 1), dt.date(2016, 2, 29))


def validate_deliveries(raw: DataFrame) -> DataFrame:
    """One row per trip_id: the first delivery, its arrival, delivery count and first failing rule."""
    cols = [c for c in raw.columns if c != "trip_id"]
    per_trip = raw.groupBy("trip_id").agg(
        F.min_by(F.struct(*cols), F.col("ingested_at")).alias("r"),
        F.count(F.lit(1)).cast("int").alias("deliveries"),
    )
    flat = per_trip.select("trip_id", *[F.col(f"r.{c}").alias(c) for c in cols], "deliveries")
    reason = (
        F.when(F.col("pickup_zip").isNull(), "missing_pickup_zip")
        .when(F.col("fare_amount").isNull() | F.isnan("fare_amount"), "missing_fare")
        .when(
            F.col("tpep_dropoff_datetime").isNotNull()
            & (F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime")),
            "dropoff_before_pickup",
        )
    )
    return flat.withColumn("first_ingested_at", F.col("ingested_at")).withColumn("reason", reason)


def ingest_trips(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str, work_path: str) -> DataFrame:
    """Write clean trips (partitioned by pickup month) and quarantined trips with a reason.

    Output paths are overwritten, so rerunning on the same input gives the same
    tables.  Returns the per-trip validation rows.
    """
    checked = validate_deliveries(raw)
    checked.write.mode("overwrite").parquet(work_path)
    checked = spark.read.parquet(work_path)
    cols = list(raw.columns)
    (
        checked.where(F.col("reason").isNull())
        .select(*cols)
        .withColumn("pickup_month", month_id("tpep_pickup_datetime"))
        .write.mode("overwrite")
        .partitionBy("pickup_month")
        .parquet(clean_path)
    )
    checked.where(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("overwrite").parquet(quarantine_path)
    return checked.select("trip_id", "first_ingested_at", "deliveries", "reason")


def trip_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse re-deliveries, validate each trip, write clean and quarantined trips."""
    root = run_dir(spark, "trip_ingest_quarantine")
    return ingest_trips(spark, read_trips(spark, data_dir), f"{root}/clean", f"{root}/quarantine", f"{root}/checked")


def payment_kind(col: str = "payment_type"):
    """Payment type trimmed and lower-cased; anything but the four known kinds is 'other'."""
    norm = F.lower(F.trim(F.col(col)))
    return F.coalesce(*[F.when(norm == F.lit(k), F.lit(v)) for k, v in PAYMENT_TYPES.items()], F.lit("other"))


def trip_daily_payment_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data behind a stacked area chart: per UTC pickup date and payment kind, the
    total fare and its running stack (kinds stacked in a fixed order)."""
    trips = trips_once(spark, data_dir, ["tpep_pickup_datetime", "payment_type", "fare_amount"])
    fare = present("fare_amount")
    daily = trips.where(fare.isNotNull()).groupBy(
        utc_date("tpep_pickup_datetime").alias("pickup_date"), payment_kind().alias("kind")
    ).agg(F.sum("fare_amount").alias("total_fare"), F.count(F.lit(1)).alias("trips"))
    order = list(PAYMENT_TYPES.values()) + ["other"]
    rank = F.coalesce(*[F.when(F.col("kind") == F.lit(k), F.lit(i)) for i, k in enumerate(order)])
    # One window per date: at most five rows each.
    w = Window.partitionBy("pickup_date").orderBy(rank).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("pickup_date", "kind", "total_fare", "trips", F.sum("total_fare").over(w).alias("stacked_fare"))


def trip_fare_distance_scatter(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 123) -> DataFrame:
    """Data behind a scatter plot: a seeded sample of at most ``n`` distinct trips with
    both distance and fare present."""
    trips = trips_once(spark, data_dir, ["trip_distance", "fare_amount"])
    both = trips.where(present("trip_distance").isNotNull() & present("fare_amount").isNotNull())
    return seeded_sample(both, "trip_id", n, seed).select("trip_id", "trip_distance", "fare_amount")
