WITH chosen AS (
  SELECT parent_run_id, metrics['auc'] AS auc, unnest(map_entries(params)) AS p
  FROM trial_runs
  WHERE parent_run_id IS NOT NULL AND status = 'FINISHED' AND metrics['auc'] IS NOT NULL AND NOT isnan(metrics['auc'])
), texts AS (
  SELECT parent_run_id, auc, p.key AS parameter, regexp_replace(p.value, '^\s+|\s+$', '', 'g') AS t FROM chosen
), numbers AS (
  SELECT parent_run_id, auc, parameter, try_cast(t AS DOUBLE) AS v
  FROM texts
  WHERE regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(t AS DOUBLE))
), ranks AS (
  SELECT parent_run_id, parameter,
         rank() OVER (PARTITION BY parent_run_id, parameter ORDER BY v)
           + (count(*) OVER (PARTITION BY parent_run_id, parameter, v) - 1) / 2 AS rv,
         rank() OVER (PARTITION BY parent_run_id, parameter ORDER BY auc)
           + (count(*) OVER (PARTITION BY parent_run_id, parameter, auc) - 1) / 2 AS ra
  FROM numbers
)
SELECT parent_run_id, parameter, count(*) AS trials,
       CASE WHEN min(rv) < max(rv) AND min(ra) < max(ra)
            THEN CASE WHEN abs(corr(rv, ra)) < 1e-9 THEN 0.0 ELSE corr(rv, ra) END END AS correlation
FROM ranks
GROUP BY parent_run_id, parameter
