-- Publication instant, epoch seconds and UTC month of each article; unparseable text gives NULL.
WITH p AS (
  SELECT article_id, trim(published) AS s FROM news_articles
), t AS (
  SELECT article_id,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{2}:\d{2}') THEN try_strptime(s, '%Y-%m-%dT%H:%M:%S.%g%z')
         WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(s || '+00:00', '%Y-%m-%d %H:%M:%S%z')
         WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s || ' 00:00:00+00:00', '%Y-%m-%d %H:%M:%S%z')
    END AS published_at
  FROM p
)
SELECT article_id, published_at, CAST(floor(epoch_us(published_at) / 1000000) AS BIGINT) AS published_epoch,
       strftime(timezone('UTC', published_at), '%Y-%m') AS published_month
FROM t
