-- Distinct trips at 0-based positions 1000 to 1999 of pickup-time order.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1), numbered AS (
  SELECT row_number() OVER (ORDER BY tpep_pickup_datetime, trip_id) - 1 AS position, trip_id, tpep_pickup_datetime FROM trips
)
SELECT * FROM numbered WHERE position >= 1000 AND position < 2000
