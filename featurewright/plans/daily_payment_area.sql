-- Per UTC pickup date and payment kind: total fare, trips and the running stack in kind order.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1),
typed AS (
  SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date,
         CASE lower(trim(payment_type)) WHEN 'credit' THEN 'credit' WHEN 'cash' THEN 'cash'
              WHEN 'no charge' THEN 'no_charge' WHEN 'dispute' THEN 'dispute' ELSE 'other' END AS kind,
         fare_amount
  FROM trips WHERE isfinite(fare_amount)
), daily AS (
  SELECT pickup_date, kind, sum(fare_amount) AS total_fare, count(*) AS trips FROM typed GROUP BY pickup_date, kind
)
SELECT pickup_date, kind, total_fare, trips,
       sum(total_fare) OVER (PARTITION BY pickup_date ORDER BY CASE kind WHEN 'credit' THEN 0 WHEN 'cash' THEN 1
                             WHEN 'no_charge' THEN 2 WHEN 'dispute' THEN 3 ELSE 4 END
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stacked_fare
FROM daily
