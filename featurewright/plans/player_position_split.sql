-- Players with a position, split 60/20/20 within each position by the seeded hash md5('140265688:' || _c0) (ties by _c0).
WITH r AS (
  SELECT _c0, POSITION, ('0x' || substr(md5('140265688:' || _c0), 1, 13))::BIGINT / 4503599627370496.0 AS h
  FROM player_stats WHERE POSITION IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY POSITION ORDER BY h, _c0) - 1 AS k, count(*) OVER (PARTITION BY POSITION) AS n
  FROM r
)
SELECT _c0, POSITION,
       CASE WHEN k < floor(n * 0.6) THEN 'train'
            WHEN k < floor(n * 0.6) + floor(n * 0.2) THEN 'validation'
            ELSE 'test' END AS split
FROM ranked
