-- Squares of distance, fare and tip per trip; a missing input gives NULL.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1)
SELECT trip_id,
       (CASE WHEN isfinite(trip_distance) THEN trip_distance END) * (CASE WHEN isfinite(trip_distance) THEN trip_distance END) AS trip_distance_sq,
       (CASE WHEN isfinite(fare_amount) THEN fare_amount END) * (CASE WHEN isfinite(fare_amount) THEN fare_amount END) AS fare_amount_sq,
       (CASE WHEN isfinite(tip_amount) THEN tip_amount END) * (CASE WHEN isfinite(tip_amount) THEN tip_amount END) AS tip_amount_sq
FROM trips
