-- Per distinct trip: first arrival, deliveries and the first failing validation rule.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn,
         count(*) OVER (PARTITION BY trip_id) AS n FROM taxi_trips)
SELECT trip_id, ingested_at AS first_ingested_at, CAST(n AS INTEGER) AS deliveries,
       CASE WHEN pickup_zip IS NULL THEN 'missing_pickup_zip'
            WHEN fare_amount IS NULL OR NOT isfinite(fare_amount) THEN 'missing_fare'
            WHEN tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
       END AS reason
FROM firsts WHERE rn = 1
