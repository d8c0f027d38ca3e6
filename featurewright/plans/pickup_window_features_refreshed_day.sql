-- Pickup windows ending in (2016-02-14 00:00, 2016-02-15 00:00], each from all trips in the whole window.
WITH trips AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn
    FROM taxi_trips
    WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2016-02-13 23:15:00+00'
      AND tpep_pickup_datetime <  TIMESTAMPTZ '2016-02-15 00:00:00+00')
  WHERE rn = 1 AND pickup_zip IS NOT NULL
), expanded AS (
  SELECT pickup_zip AS zip, fare_amount,
         (epoch_us(tpep_pickup_datetime) // 900000000 + unnest([1, 2, 3, 4])) * 900 AS ts
  FROM trips
)
SELECT CAST(zip AS INTEGER) AS zip, CAST(ts AS INTEGER) AS ts,
       strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm,
       CAST(avg(fare_amount) AS FLOAT) AS mean_fare_window_1h_pickup_zip,
       CAST(count(*) AS INTEGER) AS count_trips_window_1h_pickup_zip
FROM expanded
WHERE ts > epoch(TIMESTAMPTZ '2016-02-14 00:00:00+00') AND ts <= epoch(TIMESTAMPTZ '2016-02-15 00:00:00+00')
GROUP BY zip, ts
