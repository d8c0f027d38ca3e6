-- Twenty longest distinct trips by distance (NULL and NaN last), ties by trip id.
WITH trips AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn FROM taxi_trips) WHERE rn = 1), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY (CASE WHEN isfinite(trip_distance) THEN trip_distance END) DESC NULLS LAST, trip_id) AS INTEGER) AS rank,
         trip_id, trip_distance, fare_amount, tpep_pickup_datetime FROM trips
)
SELECT * FROM ranked WHERE rank <= 20
