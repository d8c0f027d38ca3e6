-- Per flower label: index, files, non-empty files and the number of classes.
WITH f AS (
  SELECT regexp_extract(path, '^(.*/)?flower_photos/([^/]+)/([^/]+)$', 2) AS label, octet_length(content) AS n FROM flower_images
  WHERE regexp_full_match(path, '^(.*/)?flower_photos/([^/]+)/([^/]+)$')
), per AS (SELECT label, count(*) AS files, count(*) FILTER (WHERE n > 0) AS non_empty FROM f GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index, files, non_empty,
       CAST(count(*) OVER () AS INTEGER) AS classes
FROM per
