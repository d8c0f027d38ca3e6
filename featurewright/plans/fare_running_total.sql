-- Running fare total in pickup order; a missing fare shows NULL and is skipped by the sum.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1), f AS (SELECT trip_id, tpep_pickup_datetime, (CASE WHEN isfinite(fare_amount) THEN fare_amount END) AS fare FROM trips)
SELECT trip_id,
       row_number() OVER (ORDER BY tpep_pickup_datetime, trip_id) AS position,
       CASE WHEN fare IS NULL THEN NULL ELSE
         sum(coalesce(fare, 0)) OVER (ORDER BY tpep_pickup_datetime, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running_fare
FROM f
