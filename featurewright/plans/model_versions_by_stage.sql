-- Per model: latest version, versions now in Production and Staging, number of archived versions.
WITH e AS (
  SELECT *, CASE lower(trim(stage)) WHEN 'none' THEN 'None' WHEN 'staging' THEN 'Staging'
              WHEN 'production' THEN 'Production' WHEN 'archived' THEN 'Archived' ELSE trim(stage) END AS st
  FROM model_events
), cur AS (
  SELECT model_name, version, st FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY ts DESC, event_id DESC) AS rn FROM e)
  WHERE rn = 1
)
SELECT model_name, CAST(max(version) AS INTEGER) AS latest_version,
       CAST(max(version) FILTER (WHERE st = 'Production') AS INTEGER) AS production_version,
       CAST(max(version) FILTER (WHERE st = 'Staging') AS INTEGER) AS staging_version,
       CAST(count(*) FILTER (WHERE st = 'Archived') AS BIGINT) AS archived
FROM cur GROUP BY model_name
