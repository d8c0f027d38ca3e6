-- Per UTC pickup date: distinct trips, trips first arriving over an hour after they ended, extra deliveries, worst lateness.
WITH firsts AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn, count(*) OVER (PARTITION BY trip_id) AS n
  FROM taxi_trips
), t AS (
  SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, n,
         CAST(floor((epoch_us(ingested_at) - epoch_us(CASE WHEN tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime
                                                  THEN tpep_dropoff_datetime ELSE tpep_pickup_datetime END)) / 1000000) AS BIGINT) AS late_s
  FROM firsts WHERE rn = 1
)
SELECT pickup_date, count(*) AS trips, count(*) FILTER (WHERE late_s > 3600) AS late_trips,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered_rows, max(late_s) AS max_lateness_s
FROM t GROUP BY pickup_date
