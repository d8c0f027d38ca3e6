-- TF-IDF of the 1,024 most frequent uni- and bigrams of author and type (each its own vocabulary), L2-normalised per article.
WITH docs AS (
  SELECT article_id, 'author' AS col, lower(coalesce(author, '')) AS t FROM news_articles
  UNION ALL SELECT article_id, 'type', lower(coalesce(type, '')) FROM news_articles
), toks AS (
  SELECT article_id, col, regexp_extract_all(t, '[\p{L}\p{N}_]{2,}') AS tk FROM docs
), terms AS (
  SELECT article_id, col, unnest(tk) AS term FROM toks
  UNION ALL
  SELECT article_id, col, unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) FROM toks WHERE len(tk) >= 2
), tf AS (
  SELECT article_id, col, term, count(*) AS tf FROM terms GROUP BY ALL
), stats AS (
  SELECT col, term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY ALL
), vocab AS (
  SELECT col, term, ln((1 + (SELECT count(*) FROM news_articles)) / (1 + df)) + 1 AS idf FROM (
    SELECT *, row_number() OVER (PARTITION BY col ORDER BY total DESC, term) AS r FROM stats) WHERE r <= 1024
), w AS (
  SELECT tf.article_id, tf.col, tf.term, tf.tf * v.idf AS w FROM tf JOIN vocab v USING (col, term)
)
SELECT article_id, col AS "column", term, w / sqrt(sum(w * w) OVER (PARTITION BY article_id, col)) AS weight
FROM w
