-- Files directly inside a class folder under flower_photos, with the label and its rank among labels.
WITH f AS (
  SELECT path, regexp_extract(path, '^(.*/)?flower_photos/([^/]+)/([^/]+)$', 2) AS label, content FROM flower_images
  WHERE regexp_full_match(path, '^(.*/)?flower_photos/([^/]+)/([^/]+)$')
), l AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index FROM (SELECT DISTINCT label FROM f))
SELECT f.path, f.label, l.label_index, CAST(octet_length(f.content) AS BIGINT) AS length, f.content
FROM f JOIN l USING (label)
