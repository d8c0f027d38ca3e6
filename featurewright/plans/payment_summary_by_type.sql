-- Trips, mean fare and mean tip per normalised payment type, metrics as rows.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1), typed AS (
  SELECT CASE lower(trim(payment_type)) WHEN 'credit' THEN 'credit' WHEN 'cash' THEN 'cash'
              WHEN 'no charge' THEN 'no_charge' WHEN 'dispute' THEN 'dispute' ELSE 'other' END AS kind,
         fare_amount, (CASE WHEN isfinite(tip_amount) THEN tip_amount END) AS tip
  FROM trips
), per AS (
  SELECT kind, CAST(count(*) AS DOUBLE) AS trips, avg(fare_amount) AS avg_fare, avg(tip) AS avg_tip FROM typed GROUP BY kind
), long AS (
  SELECT 'trips' AS metric, kind, trips AS v FROM per
  UNION ALL SELECT 'avg_fare', kind, avg_fare FROM per
  UNION ALL SELECT 'avg_tip', kind, avg_tip FROM per
)
SELECT metric,
       coalesce(max(v) FILTER (WHERE kind = 'credit'), CASE metric WHEN 'trips' THEN 0 END) AS credit,
       coalesce(max(v) FILTER (WHERE kind = 'cash'), CASE metric WHEN 'trips' THEN 0 END) AS cash,
       coalesce(max(v) FILTER (WHERE kind = 'no_charge'), CASE metric WHEN 'trips' THEN 0 END) AS no_charge,
       coalesce(max(v) FILTER (WHERE kind = 'dispute'), CASE metric WHEN 'trips' THEN 0 END) AS dispute,
       coalesce(max(v) FILTER (WHERE kind = 'other'), CASE metric WHEN 'trips' THEN 0 END) AS other
FROM long GROUP BY metric
