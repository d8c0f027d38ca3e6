-- Non-empty labeled images dealt into two shards of sizes differing by at most one; steps per epoch at batch 32.
WITH f AS (
  SELECT path FROM flower_images
  WHERE regexp_full_match(path, '^(.*/)?flower_photos/([^/]+)/([^/]+)$') AND octet_length(content) > 0
), n AS (SELECT count(*) AS total FROM f)
SELECT CAST(s.shard AS INTEGER) AS shard,
       CAST(CASE WHEN s.shard = 0 THEN (n.total + 1) // 2 ELSE n.total // 2 END AS BIGINT) AS rows,
       CAST(n.total // 64 AS BIGINT) AS steps_per_epoch
FROM (SELECT unnest([0, 1]) AS shard) s, n
