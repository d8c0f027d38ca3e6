-- Train-fitted encoding of every split player row: mean-imputed numerics and one-hot PLAYER/TEAM, all standardized with train statistics.
WITH typed AS (
SELECT _c0, PLAYER, POSITION, CASE WHEN CASE WHEN regexp_full_match(trim(AGE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AGE) AS DOUBLE) END = floor(CASE WHEN regexp_full_match(trim(AGE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AGE) AS DOUBLE) END) THEN CAST(CASE WHEN regexp_full_match(trim(AGE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AGE) AS DOUBLE) END AS INTEGER) END AS AGE, TEAM, SEASON,
  CASE WHEN regexp_full_match(trim(G), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(G) AS DOUBLE) END AS G,
  CASE WHEN regexp_full_match(trim(GS), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(GS) AS DOUBLE) END AS GS,
  CASE WHEN regexp_full_match(trim(MP), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(MP) AS DOUBLE) END AS MP,
  CASE WHEN regexp_full_match(trim(FG), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG) AS DOUBLE) END AS FG,
  CASE WHEN regexp_full_match(trim(FGA), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FGA) AS DOUBLE) END AS FGA,
  CASE WHEN regexp_full_match(trim(FG_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG_PCT) AS DOUBLE) END AS FG_PCT,
  CASE WHEN regexp_full_match(trim(FG3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG3) AS DOUBLE) END AS FG3,
  CASE WHEN regexp_full_match(trim(FG3A), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG3A) AS DOUBLE) END AS FG3A,
  CASE WHEN regexp_full_match(trim(FG3_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG3_PCT) AS DOUBLE) END AS FG3_PCT,
  CASE WHEN regexp_full_match(trim(FG2), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG2) AS DOUBLE) END AS FG2,
  CASE WHEN regexp_full_match(trim(FG2A), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG2A) AS DOUBLE) END AS FG2A,
  CASE WHEN regexp_full_match(trim(FG2_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG2_PCT) AS DOUBLE) END AS FG2_PCT,
  CASE WHEN regexp_full_match(trim(EFG_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(EFG_PCT) AS DOUBLE) END AS EFG_PCT,
  CASE WHEN regexp_full_match(trim(FT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FT) AS DOUBLE) END AS FT,
  CASE WHEN regexp_full_match(trim(FTA), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FTA) AS DOUBLE) END AS FTA,
  CASE WHEN regexp_full_match(trim(FT_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FT_PCT) AS DOUBLE) END AS FT_PCT,
  CASE WHEN regexp_full_match(trim(ORB), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ORB) AS DOUBLE) END AS ORB,
  CASE WHEN regexp_full_match(trim(DRB), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DRB) AS DOUBLE) END AS DRB,
  CASE WHEN regexp_full_match(trim(TRB), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TRB) AS DOUBLE) END AS TRB,
  CASE WHEN regexp_full_match(trim(AST), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AST) AS DOUBLE) END AS AST,
  CASE WHEN regexp_full_match(trim(STL), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(STL) AS DOUBLE) END AS STL,
  CASE WHEN regexp_full_match(trim(BLK), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(BLK) AS DOUBLE) END AS BLK,
  CASE WHEN regexp_full_match(trim(TOV), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TOV) AS DOUBLE) END AS TOV,
  CASE WHEN regexp_full_match(trim(PF), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PF) AS DOUBLE) END AS PF,
  CASE WHEN regexp_full_match(trim(PTS), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PTS) AS DOUBLE) END AS PTS,
  CAST(CASE WHEN AGE IS NOT NULL AND (CASE WHEN CASE WHEN regexp_full_match(trim(AGE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AGE) AS DOUBLE) END = floor(CASE WHEN regexp_full_match(trim(AGE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AGE) AS DOUBLE) END) THEN CAST(CASE WHEN regexp_full_match(trim(AGE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AGE) AS DOUBLE) END AS INTEGER) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN G IS NOT NULL AND (CASE WHEN regexp_full_match(trim(G), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(G) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN GS IS NOT NULL AND (CASE WHEN regexp_full_match(trim(GS), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(GS) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN MP IS NOT NULL AND (CASE WHEN regexp_full_match(trim(MP), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(MP) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FGA IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FGA), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FGA) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG_PCT IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG_PCT) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG3 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG3), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG3) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG3A IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG3A), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG3A) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG3_PCT IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG3_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG3_PCT) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG2 IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG2), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG2) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG2A IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG2A), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG2A) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FG2_PCT IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FG2_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FG2_PCT) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN EFG_PCT IS NOT NULL AND (CASE WHEN regexp_full_match(trim(EFG_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(EFG_PCT) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FT IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FT) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FTA IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FTA), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FTA) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN FT_PCT IS NOT NULL AND (CASE WHEN regexp_full_match(trim(FT_PCT), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(FT_PCT) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN ORB IS NOT NULL AND (CASE WHEN regexp_full_match(trim(ORB), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(ORB) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN DRB IS NOT NULL AND (CASE WHEN regexp_full_match(trim(DRB), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(DRB) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN TRB IS NOT NULL AND (CASE WHEN regexp_full_match(trim(TRB), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TRB) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN AST IS NOT NULL AND (CASE WHEN regexp_full_match(trim(AST), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(AST) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN STL IS NOT NULL AND (CASE WHEN regexp_full_match(trim(STL), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(STL) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN BLK IS NOT NULL AND (CASE WHEN regexp_full_match(trim(BLK), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(BLK) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN TOV IS NOT NULL AND (CASE WHEN regexp_full_match(trim(TOV), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(TOV) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN PF IS NOT NULL AND (CASE WHEN regexp_full_match(trim(PF), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PF) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END + CASE WHEN PTS IS NOT NULL AND (CASE WHEN regexp_full_match(trim(PTS), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(PTS) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END AS INTEGER) AS bad_cells
FROM player_stats
), split AS (
WITH r AS (
  SELECT _c0, POSITION, ('0x' || substr(md5('140265688:' || _c0), 1, 13))::BIGINT / 4503599627370496.0 AS h
  FROM player_stats WHERE POSITION IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY POSITION ORDER BY h, _c0) - 1 AS k, count(*) OVER (PARTITION BY POSITION) AS n
  FROM r
)
SELECT _c0, POSITION,
       CASE WHEN k < floor(n * 0.6) THEN 'train'
            WHEN k < floor(n * 0.6) + floor(n * 0.2) THEN 'validation'
            ELSE 'test' END AS split
FROM ranked
), rows AS (SELECT t.*, s.split FROM typed t JOIN split s USING (_c0)),
nums AS (
    SELECT _c0 AS key, split, '_c0' AS feature, CASE WHEN isfinite(TRY_CAST(_c0 AS DOUBLE)) THEN TRY_CAST(_c0 AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'AGE' AS feature, CASE WHEN isfinite(CAST(AGE AS DOUBLE)) THEN CAST(AGE AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'G' AS feature, CASE WHEN isfinite(CAST(G AS DOUBLE)) THEN CAST(G AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'GS' AS feature, CASE WHEN isfinite(CAST(GS AS DOUBLE)) THEN CAST(GS AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'MP' AS feature, CASE WHEN isfinite(CAST(MP AS DOUBLE)) THEN CAST(MP AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG' AS feature, CASE WHEN isfinite(CAST(FG AS DOUBLE)) THEN CAST(FG AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FGA' AS feature, CASE WHEN isfinite(CAST(FGA AS DOUBLE)) THEN CAST(FGA AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG_PCT' AS feature, CASE WHEN isfinite(CAST(FG_PCT AS DOUBLE)) THEN CAST(FG_PCT AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG3' AS feature, CASE WHEN isfinite(CAST(FG3 AS DOUBLE)) THEN CAST(FG3 AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG3A' AS feature, CASE WHEN isfinite(CAST(FG3A AS DOUBLE)) THEN CAST(FG3A AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG3_PCT' AS feature, CASE WHEN isfinite(CAST(FG3_PCT AS DOUBLE)) THEN CAST(FG3_PCT AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG2' AS feature, CASE WHEN isfinite(CAST(FG2 AS DOUBLE)) THEN CAST(FG2 AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG2A' AS feature, CASE WHEN isfinite(CAST(FG2A AS DOUBLE)) THEN CAST(FG2A AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FG2_PCT' AS feature, CASE WHEN isfinite(CAST(FG2_PCT AS DOUBLE)) THEN CAST(FG2_PCT AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'EFG_PCT' AS feature, CASE WHEN isfinite(CAST(EFG_PCT AS DOUBLE)) THEN CAST(EFG_PCT AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FT' AS feature, CASE WHEN isfinite(CAST(FT AS DOUBLE)) THEN CAST(FT AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FTA' AS feature, CASE WHEN isfinite(CAST(FTA AS DOUBLE)) THEN CAST(FTA AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'FT_PCT' AS feature, CASE WHEN isfinite(CAST(FT_PCT AS DOUBLE)) THEN CAST(FT_PCT AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'ORB' AS feature, CASE WHEN isfinite(CAST(ORB AS DOUBLE)) THEN CAST(ORB AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'DRB' AS feature, CASE WHEN isfinite(CAST(DRB AS DOUBLE)) THEN CAST(DRB AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'TRB' AS feature, CASE WHEN isfinite(CAST(TRB AS DOUBLE)) THEN CAST(TRB AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'AST' AS feature, CASE WHEN isfinite(CAST(AST AS DOUBLE)) THEN CAST(AST AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'STL' AS feature, CASE WHEN isfinite(CAST(STL AS DOUBLE)) THEN CAST(STL AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'BLK' AS feature, CASE WHEN isfinite(CAST(BLK AS DOUBLE)) THEN CAST(BLK AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'TOV' AS feature, CASE WHEN isfinite(CAST(TOV AS DOUBLE)) THEN CAST(TOV AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'PF' AS feature, CASE WHEN isfinite(CAST(PF AS DOUBLE)) THEN CAST(PF AS DOUBLE) END AS v FROM rows
    UNION ALL SELECT _c0 AS key, split, 'PTS' AS feature, CASE WHEN isfinite(CAST(PTS AS DOUBLE)) THEN CAST(PTS AS DOUBLE) END AS v FROM rows
), num_stats AS (
  SELECT feature, avg(v) FILTER (WHERE split = 'train') AS m FROM nums GROUP BY feature
), num_filled AS (
  SELECT n.key, n.split, n.feature, coalesce(n.v, s.m) AS v FROM nums n JOIN num_stats s USING (feature)
), num_std AS (
  SELECT feature, avg(v) FILTER (WHERE split = 'train') AS m, stddev_pop(v) FILTER (WHERE split = 'train') AS s FROM num_filled GROUP BY feature
), cats AS (
  SELECT _c0 AS key, split, 'PLAYER' AS col, PLAYER AS val FROM rows UNION ALL SELECT _c0, split, 'TEAM', TEAM FROM rows
), vocab AS (
  SELECT col, val, count(*) / (SELECT count(*) FROM rows WHERE split = 'train') AS p
  FROM cats WHERE split = 'train' AND val IS NOT NULL GROUP BY col, val
), onehot AS (
  SELECT c.key, v.col || '=' || v.val AS feature,
         CASE WHEN sqrt(v.p * (1 - v.p)) = 0 THEN 0.0
              ELSE ((CASE WHEN c.val = v.val THEN 1.0 ELSE 0.0 END) - v.p) / sqrt(v.p * (1 - v.p)) END AS value
  FROM cats c JOIN vocab v ON v.col = c.col
)
SELECT n.key AS _c0, n.feature, CASE WHEN coalesce(s.s, 0) = 0 THEN 0.0 ELSE (n.v - s.m) / s.s END AS value
FROM num_filled n JOIN num_std s USING (feature)
UNION ALL
SELECT key, feature, value FROM onehot
