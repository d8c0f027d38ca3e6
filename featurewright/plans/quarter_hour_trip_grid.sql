-- Every 15-minute slot end between the first and last pickup, with calendar fields and trip counts.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1), slots AS (
  SELECT (epoch_us(tpep_pickup_datetime) + 899999999) // 900000000 * 900 AS slot FROM trips
), counts AS (SELECT slot, count(*) AS n FROM slots GROUP BY slot),
grid AS (SELECT unnest(range((SELECT min(slot) FROM slots), (SELECT max(slot) FROM slots) + 1, 900)) AS slot)
SELECT CAST(g.slot AS INTEGER) AS ts, to_timestamp(g.slot) AS slot_end,
       strftime(make_timestamp(g.slot * 1000000), '%Y-%m') AS yyyy_mm,
       CASE WHEN isodow(timezone('America/New_York', to_timestamp(g.slot))) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       CAST(coalesce(c.n, 0) AS BIGINT) AS trips
FROM grid g LEFT JOIN counts c ON c.slot = g.slot
