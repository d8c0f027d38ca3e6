-- Each distinct trip with the zone name and borough of its pickup zip.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1)
SELECT t.trip_id, t.pickup_zip, z.zone_name, z.borough
FROM trips t LEFT JOIN zip_zones z ON z.zip = t.pickup_zip
