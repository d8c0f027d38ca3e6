-- Rides counted in 30-minute dropoff windows ending on New York weekends versus weekdays.
WITH trips AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips)
  WHERE rn = 1 AND dropoff_zip IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
), w AS (
  SELECT (epoch_us(tpep_dropoff_datetime) // 1800000000 + 1) * 1800 AS ts FROM trips
)
SELECT CAST(count(*) AS BIGINT) AS num_rides,
       CASE WHEN isodow(timezone('America/New_York', to_timestamp(ts))) IN (6, 7) THEN 1 ELSE 0 END AS dropoff_is_weekend
FROM w GROUP BY 2
