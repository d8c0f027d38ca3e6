-- Each distinct trip with window features looked up at its times rounded down (windows ending at or before the trip).
WITH trips AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips)
  WHERE rn = 1
), pick AS (
  SELECT zip, ts, CAST(avg(fare_amount) AS FLOAT) AS mean_fare_window_1h_pickup_zip,
         CAST(count(*) AS INTEGER) AS count_trips_window_1h_pickup_zip
  FROM (SELECT pickup_zip AS zip, fare_amount,
               (epoch_us(tpep_pickup_datetime) // 900000000 + unnest([1, 2, 3, 4])) * 900 AS ts
        FROM trips WHERE pickup_zip IS NOT NULL)
  GROUP BY zip, ts
), drop_feats AS (
  SELECT zip, ts, CAST(count(*) AS INTEGER) AS count_trips_window_30m_dropoff_zip,
         CASE WHEN isodow(timezone('America/New_York', to_timestamp(ts))) IN (6, 7) THEN 1 ELSE 0 END AS dropoff_is_weekend
  FROM (SELECT dropoff_zip AS zip, (epoch_us(tpep_dropoff_datetime) // 1800000000 + 1) * 1800 AS ts
        FROM trips WHERE dropoff_zip IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL)
  GROUP BY zip, ts
)
SELECT t.trip_id, t.trip_distance, t.pickup_zip, t.dropoff_zip, t.fare_amount,
       p.mean_fare_window_1h_pickup_zip, p.count_trips_window_1h_pickup_zip,
       d.count_trips_window_30m_dropoff_zip, d.dropoff_is_weekend
FROM trips t
LEFT JOIN pick p ON p.zip = t.pickup_zip AND p.ts = epoch_us(t.tpep_pickup_datetime) // 900000000 * 900
LEFT JOIN drop_feats d ON d.zip = t.dropoff_zip AND d.ts = epoch_us(t.tpep_dropoff_datetime) // 1800000000 * 1800
