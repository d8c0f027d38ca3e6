-- Global maximum per numeric trip column over the raw rows, NaN ignored.
SELECT max(passenger_count) AS max_passenger_count,
       max((CASE WHEN isfinite(trip_distance) THEN trip_distance END)) AS max_trip_distance,
       max((CASE WHEN isfinite(fare_amount) THEN fare_amount END)) AS max_fare_amount,
       max((CASE WHEN isfinite(tip_amount) THEN tip_amount END)) AS max_tip_amount,
       max((CASE WHEN isfinite(total_amount) THEN total_amount END)) AS max_total_amount
FROM taxi_trips
