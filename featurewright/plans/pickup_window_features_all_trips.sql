-- Pickup fare features over every trip (no time bound): one-hour windows every 15 minutes.
WITH trips AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips)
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
FROM expanded GROUP BY zip, ts
