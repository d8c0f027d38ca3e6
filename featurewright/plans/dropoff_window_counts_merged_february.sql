-- January 1-30 dropoff counts with February 1-28 counts upserted by (zip, ts).
WITH trips AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingested_at) AS rn
    FROM taxi_trips
    WHERE (tpep_dropoff_datetime >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND tpep_dropoff_datetime < TIMESTAMPTZ '2016-01-31 00:00:00+00')
       OR (tpep_dropoff_datetime >= TIMESTAMPTZ '2016-02-01 00:00:00+00' AND tpep_dropoff_datetime < TIMESTAMPTZ '2016-02-29 00:00:00+00'))
  WHERE rn = 1 AND dropoff_zip IS NOT NULL
), w AS (
  SELECT dropoff_zip AS zip,
         CASE WHEN tpep_dropoff_datetime < TIMESTAMPTZ '2016-02-01 00:00:00+00' THEN 1 ELSE 2 END AS batch,
         (epoch_us(tpep_dropoff_datetime) // 1800000000 + 1) * 1800 AS ts
  FROM trips
), feats AS (
  SELECT zip, ts, batch, count(*) AS n FROM w GROUP BY zip, ts, batch
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY zip, ts ORDER BY batch DESC) AS pick FROM feats
)
SELECT CAST(zip AS INTEGER) AS zip, CAST(ts AS INTEGER) AS ts,
       strftime(make_timestamp(ts * 1000000), '%Y-%m') AS yyyy_mm,
       CAST(n AS INTEGER) AS count_trips_window_30m_dropoff_zip,
       CASE WHEN isodow(timezone('America/New_York', to_timestamp(ts))) IN (6, 7) THEN 1 ELSE 0 END AS dropoff_is_weekend
FROM latest WHERE pick = 1
