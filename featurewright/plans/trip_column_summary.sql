-- Count, mean, sample stddev, min, exact quartiles and max per numeric trip column (raw rows, NaN ignored).
WITH long AS (
  SELECT c AS "column", (CASE WHEN isfinite(v) THEN v END) AS value FROM (
    SELECT unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'total_amount']) AS c,
           unnest([CAST(passenger_count AS DOUBLE), trip_distance, fare_amount, tip_amount, total_amount]) AS v
    FROM taxi_trips)
)
SELECT "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY "column"
