-- Trips and mean fare per borough of the pickup zip (inner join to the zone table).
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1)
SELECT z.borough, count(*) AS trips, avg((CASE WHEN isfinite(t.fare_amount) THEN t.fare_amount END)) AS avg_fare
FROM trips t JOIN zip_zones z ON z.zip = t.pickup_zip
GROUP BY z.borough ORDER BY z.borough
