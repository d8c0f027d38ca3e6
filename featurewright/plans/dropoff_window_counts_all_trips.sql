-- Dropoff trip counts over every trip: 30-minute windows, weekend flag from the window end in New York.
WITH trips AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips)
  WHERE rn = 1 AND dropoff_zip IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
), w AS (
  SELECT dropoff_zip AS zip, (epoch_us(tpep_dropoff_datetime) // 1800000000 + 1) * 1800 AS ts FROM trips
)
SELECT CAST(zip AS INTEGER) AS zip, CAST(ts AS INTEGER) AS ts,
       strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm,
       CAST(count(*) AS INTEGER) AS count_trips_window_30m_dropoff_zip,
       CASE WHEN isodow(timezone('America/New_York', to_timestamp(ts))) IN (6, 7) THEN 1 ELSE 0 END AS dropoff_is_weekend
FROM w GROUP BY zip, ts
