-- Quartiles, 1.5 x IQR whiskers and outlier counts per measurement and high-quality class.
WITH w AS (SELECT *, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS high FROM wine_samples WHERE quality IS NOT NULL),
long AS (SELECT 'fixed_acidity' AS feature, high, CASE WHEN isfinite(fixed_acidity) THEN fixed_acidity END AS v FROM w
UNION ALL SELECT 'volatile_acidity' AS feature, high, CASE WHEN isfinite(volatile_acidity) THEN volatile_acidity END AS v FROM w
UNION ALL SELECT 'citric_acid' AS feature, high, CASE WHEN isfinite(citric_acid) THEN citric_acid END AS v FROM w
UNION ALL SELECT 'residual_sugar' AS feature, high, CASE WHEN isfinite(residual_sugar) THEN residual_sugar END AS v FROM w
UNION ALL SELECT 'chlorides' AS feature, high, CASE WHEN isfinite(chlorides) THEN chlorides END AS v FROM w
UNION ALL SELECT 'free_sulfur_dioxide' AS feature, high, CASE WHEN isfinite(free_sulfur_dioxide) THEN free_sulfur_dioxide END AS v FROM w
UNION ALL SELECT 'total_sulfur_dioxide' AS feature, high, CASE WHEN isfinite(total_sulfur_dioxide) THEN total_sulfur_dioxide END AS v FROM w
UNION ALL SELECT 'density' AS feature, high, CASE WHEN isfinite(density) THEN density END AS v FROM w
UNION ALL SELECT 'pH' AS feature, high, CASE WHEN isfinite(pH) THEN pH END AS v FROM w
UNION ALL SELECT 'sulphates' AS feature, high, CASE WHEN isfinite(sulphates) THEN sulphates END AS v FROM w
UNION ALL SELECT 'alcohol' AS feature, high, CASE WHEN isfinite(alcohol) THEN alcohol END AS v FROM w),
vals AS (SELECT * FROM long WHERE v IS NOT NULL),
q AS (SELECT feature, high, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM vals GROUP BY feature, high),
wk AS (SELECT q.feature, q.high,
              min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
              max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
       FROM vals JOIN q USING (feature, high) GROUP BY q.feature, q.high)
SELECT q.feature, CAST(q.high AS INTEGER) AS high, q.n, q.q1, q.median, q.q3, wk.whisker_low, wk.whisker_high,
       (SELECT count(*) FROM vals v WHERE v.feature = q.feature AND v.high = q.high AND (v.v < wk.whisker_low OR v.v > wk.whisker_high)) AS outliers
FROM q JOIN wk USING (feature, high)
