-- Transitions that archive the old Production version and promote the newest version of each model.
WITH e AS (
  SELECT *, CASE lower(trim(stage)) WHEN 'none' THEN 'None' WHEN 'staging' THEN 'Staging'
              WHEN 'production' THEN 'Production' WHEN 'archived' THEN 'Archived' ELSE trim(stage) END AS st
  FROM model_events
), cur AS (
  SELECT model_name, version, st FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY ts DESC, event_id DESC) AS rn FROM e)
  WHERE rn = 1
), per AS (
  SELECT c.model_name, max(version) AS new, max(version) FILTER (WHERE st = 'Production') AS old,
         arg_max(st, version) AS new_stage, (SELECT max(ts) FROM model_events m WHERE m.model_name = c.model_name) AS last_ts
  FROM cur c GROUP BY c.model_name
)
SELECT model_name, CAST(old AS INTEGER) AS version, 'transition' AS action, 'Archived' AS stage, last_ts + INTERVAL 1 SECOND AS ts
FROM per WHERE old IS NOT NULL AND old <> new
UNION ALL
SELECT model_name, CAST(new AS INTEGER), 'transition', 'Production', last_ts + INTERVAL 1 SECOND
FROM per WHERE new_stage <> 'Production'
