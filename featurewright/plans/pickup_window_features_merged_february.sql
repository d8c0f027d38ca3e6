-- January 1-30 pickup features with February 1-28 features upserted by (zip, ts).
WITH trips AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn
    FROM taxi_trips
    WHERE (tpep_pickup_datetime >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND tpep_pickup_datetime < TIMESTAMPTZ '2016-01-31 00:00:00+00')
       OR (tpep_pickup_datetime >= TIMESTAMPTZ '2016-02-01 00:00:00+00' AND tpep_pickup_datetime < TIMESTAMPTZ '2016-02-29 00:00:00+00'))
  WHERE rn = 1 AND pickup_zip IS NOT NULL
), expanded AS (
  SELECT pickup_zip AS zip, fare_amount,
         CASE WHEN tpep_pickup_datetime < TIMESTAMPTZ '2016-02-01 00:00:00+00' THEN 1 ELSE 2 END AS batch,
         (epoch_us(tpep_pickup_datetime) // 900000000 + unnest([1, 2, 3, 4])) * 900 AS ts
  FROM trips
), feats AS (
  SELECT zip, ts, batch, avg(fare_amount) AS mean_fare, count(*) AS n FROM expanded GROUP BY zip, ts, batch
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY zip, ts ORDER BY batch DESC) AS pick FROM feats
)
SELECT CAST(zip AS INTEGER) AS zip, CAST(ts AS INTEGER) AS ts,
       strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm,
       CAST(mean_fare AS FLOAT) AS mean_fare_window_1h_pickup_zip,
       CAST(n AS INTEGER) AS count_trips_window_1h_pickup_zip
FROM latest WHERE pick = 1
