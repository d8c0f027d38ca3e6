-- Ten pickup zips with the largest total fare, with their share of all fares.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1), per AS (
  SELECT pickup_zip AS zip, sum(fare_amount) AS total_fare, count(*) AS trips
  FROM trips WHERE pickup_zip IS NOT NULL AND fare_amount IS NOT NULL AND isfinite(fare_amount)
  GROUP BY pickup_zip
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_fare DESC, zip) AS INTEGER) AS rank, zip, total_fare,
         total_fare / sum(total_fare) OVER () AS share, trips FROM per
)
SELECT * FROM ranked WHERE rank <= 10
