-- Distinct trips of twelve monthly pickup-date ranges, anomalies removed.
WITH raw AS (
  SELECT * FROM taxi_trips
  WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
), trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM raw) WHERE rn = 1)
SELECT trip_id, tpep_pickup_datetime, passenger_count, trip_distance, total_amount FROM trips
WHERE pickup_latitude BETWEEN 40.53 AND 40.88 AND isfinite(pickup_latitude)
  AND pickup_longitude BETWEEN -74.09 AND -73.72 AND isfinite(pickup_longitude)
  AND trip_distance >= 0.25 AND trip_distance < 31 AND isfinite(trip_distance)
  AND passenger_count > 0 AND total_amount > 0 AND isfinite(total_amount)
