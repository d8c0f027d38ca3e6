-- Ten equal-width bins of quality, alcohol and density; the last bin holds the maximum.
WITH long AS (SELECT 'quality' AS col, CASE WHEN isfinite(CAST(quality AS DOUBLE)) THEN CAST(quality AS DOUBLE) END AS v FROM wine_samples
UNION ALL SELECT 'alcohol' AS col, CASE WHEN isfinite(CAST(alcohol AS DOUBLE)) THEN CAST(alcohol AS DOUBLE) END AS v FROM wine_samples
UNION ALL SELECT 'density' AS col, CASE WHEN isfinite(CAST(density AS DOUBLE)) THEN CAST(density AS DOUBLE) END AS v FROM wine_samples),
vals AS (SELECT * FROM long WHERE v IS NOT NULL),
span AS (SELECT col, min(v) AS lo, max(v) AS hi FROM vals GROUP BY col),
binned AS (
  SELECT s.col, CASE WHEN s.hi = s.lo THEN 0 ELSE
    (SELECT count(*) FROM range(1, 10) r(b) WHERE v.v >= s.lo + r.b * (s.hi - s.lo) / 10) END AS bin
  FROM vals v JOIN span s USING (col)
), counts AS (SELECT col, bin, count(*) AS n FROM binned GROUP BY col, bin),
grid AS (SELECT s.col, s.lo, s.hi, r.b AS bin FROM span s, range(0, 10) r(b))
SELECT g.col AS "column", CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * (g.hi - g.lo) / 10 END AS lower,
       CASE WHEN g.hi = g.lo THEN g.lo WHEN g.bin = 9 THEN g.hi ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / 10 END AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.col = g.col AND c.bin = g.bin
