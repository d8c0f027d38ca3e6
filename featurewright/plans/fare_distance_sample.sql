-- Up to 1,000 distinct trips with distance and fare present, smallest seeded hash md5('123:' || trip_id) first.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1)
SELECT trip_id, trip_distance, fare_amount FROM trips
WHERE isfinite(trip_distance) AND isfinite(fare_amount)
ORDER BY ('0x' || substr(md5('123:' || CAST(trip_id AS VARCHAR)), 1, 13))::BIGINT, trip_id
LIMIT 1000
