-- Exact ROC AUC of alcohol as a high-quality score (ties half), overall and per colour.
WITH r AS (
  SELECT color, CASE WHEN quality >= 7 THEN 1 ELSE 0 END AS label, alcohol AS s FROM wine_samples
  WHERE quality IS NOT NULL AND isfinite(alcohol)
), sub AS (
  SELECT 'all' AS subset, label, s FROM r
  UNION ALL SELECT 'red', label, s FROM r WHERE color = 'red'
  UNION ALL SELECT 'white', label, s FROM r WHERE color = 'white'
), names AS (SELECT unnest(['all', 'red', 'white']) AS subset),
cnt AS (SELECT subset, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM sub GROUP BY subset),
pairs AS (
  SELECT a.subset, sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS u
  FROM sub a JOIN sub b ON a.subset = b.subset AND a.label = 1 AND b.label = 0
  GROUP BY a.subset
)
SELECT names.subset, CAST(coalesce(cnt.p, 0) AS BIGINT) AS positives, CAST(coalesce(cnt.n, 0) AS BIGINT) AS negatives,
       CASE WHEN cnt.p > 0 AND cnt.n > 0 THEN pairs.u / (cnt.p * cnt.n) END AS auc
FROM names LEFT JOIN cnt USING (subset) LEFT JOIN pairs USING (subset)
