-- Child runs with parameters parsed from text, loss and duration in seconds.
WITH c AS (SELECT * FROM trial_runs WHERE parent_run_id IS NOT NULL),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(params['max_depth']), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(params['max_depth']) AS DOUBLE) END AS md,
    CASE WHEN regexp_full_match(trim(params['learning_rate']), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(params['learning_rate']) AS DOUBLE) END AS lr,
    CASE WHEN regexp_full_match(trim(params['min_child_weight']), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(params['min_child_weight']) AS DOUBLE) END AS mcw,
    CASE WHEN regexp_full_match(trim(params['C']), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(params['C']) AS DOUBLE) END AS c_
  FROM c
)
SELECT run_id, parent_run_id, status, tags['model_family'] AS model_family,
       CASE WHEN md = floor(md) THEN CAST(md AS INTEGER) END AS max_depth,
       lr AS learning_rate, mcw AS min_child_weight, c_ AS "C",
       metrics['loss'] AS loss,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s
FROM p
