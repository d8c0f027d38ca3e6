-- Stored trip rows (repeats included) picked up on a UTC date in February 2016.
SELECT * FROM taxi_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) BETWEEN DATE '2016-02-01' AND DATE '2016-02-29'
