-- The 1,000 distinct trip ids with the smallest seeded hash md5('123:' || trip_id), ties by id.
SELECT trip_id FROM (SELECT DISTINCT trip_id FROM taxi_trips)
ORDER BY ('0x' || substr(md5('123:' || CAST(trip_id AS VARCHAR)), 1, 13))::BIGINT, trip_id
LIMIT 1000
