-- Pickups, dropoffs and net flow per zip; a zip seen on one side only has NULL net.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1),
p AS (SELECT pickup_zip AS zip, count(*) AS pickups FROM trips WHERE pickup_zip IS NOT NULL GROUP BY 1),
d AS (SELECT dropoff_zip AS zip, count(*) AS dropoffs FROM trips WHERE dropoff_zip IS NOT NULL GROUP BY 1)
SELECT coalesce(p.zip, d.zip) AS zip, p.pickups, d.dropoffs, p.pickups - d.dropoffs AS net
FROM p FULL JOIN d ON p.zip = d.zip
