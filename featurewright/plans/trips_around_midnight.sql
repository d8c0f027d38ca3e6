-- Distinct trips picked up between 23:45 and 00:15 UTC on any date, both bounds included.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1)
SELECT trip_id, tpep_pickup_datetime FROM trips
WHERE epoch_us(tpep_pickup_datetime) % 86400000000 >= 85500000000
   OR epoch_us(tpep_pickup_datetime) % 86400000000 <= 900000000
