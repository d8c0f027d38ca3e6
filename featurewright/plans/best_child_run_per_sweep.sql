-- Per sweep, the finished child run with the largest AUC (later start, then larger run id, on ties).
WITH c AS (SELECT * FROM trial_runs WHERE parent_run_id IS NOT NULL),
counts AS (
  SELECT parent_run_id, count(*) AS children,
         count(*) FILTER (WHERE status = 'FINISHED' AND isfinite(metrics['auc'])) AS candidates
  FROM c GROUP BY parent_run_id
),
ranked AS (
  SELECT parent_run_id, run_id, metrics['auc'] AS auc, start_time,
         row_number() OVER (PARTITION BY parent_run_id ORDER BY metrics['auc'] DESC, start_time DESC, run_id DESC) AS rn
  FROM c WHERE status = 'FINISHED' AND isfinite(metrics['auc'])
)
SELECT r.parent_run_id, r.run_id AS best_run_id, r.auc, r.start_time, n.children, n.candidates
FROM ranked r JOIN counts n USING (parent_run_id) WHERE r.rn = 1
