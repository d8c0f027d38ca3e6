-- Mean fare and trip count per passenger count (NULL its own group).
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1)
SELECT passenger_count, avg(fare_amount) AS avg_fare, count(*) AS trips
FROM trips GROUP BY passenger_count ORDER BY passenger_count NULLS FIRST
