-- Running total across fare, tip and total of each trip; a missing cell gives NULL.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1), f AS (
  SELECT trip_id, (CASE WHEN isfinite(fare_amount) THEN fare_amount END) AS a,
         (CASE WHEN isfinite(tip_amount) THEN tip_amount END) AS b,
         (CASE WHEN isfinite(total_amount) THEN total_amount END) AS c FROM trips)
SELECT trip_id,
       a AS cum_fare,
       CASE WHEN b IS NULL THEN NULL ELSE coalesce(a, 0) + b END AS cum_tip,
       CASE WHEN c IS NULL THEN NULL ELSE coalesce(a, 0) + coalesce(b, 0) + c END AS cum_total
FROM f
