-- Most frequent value of every typed player column (ties to the smallest value), rendered as text.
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
), long AS (
  SELECT 'PLAYER' AS col, NULL::DOUBLE AS num, PLAYER AS txt, PLAYER AS text FROM typed WHERE PLAYER IS NOT NULL
  UNION ALL SELECT 'POSITION' AS col, NULL::DOUBLE AS num, POSITION AS txt, POSITION AS text FROM typed WHERE POSITION IS NOT NULL
  UNION ALL SELECT 'AGE', CAST(AGE AS DOUBLE), NULL, CASE WHEN AGE = floor(AGE) THEN CAST(CAST(AGE AS BIGINT) AS VARCHAR) ELSE CAST(CAST(AGE AS DOUBLE) AS VARCHAR) END FROM typed WHERE AGE IS NOT NULL
  UNION ALL SELECT 'TEAM' AS col, NULL::DOUBLE AS num, TEAM AS txt, TEAM AS text FROM typed WHERE TEAM IS NOT NULL
  UNION ALL SELECT 'SEASON' AS col, NULL::DOUBLE AS num, SEASON AS txt, SEASON AS text FROM typed WHERE SEASON IS NOT NULL
  UNION ALL SELECT 'G', CAST(G AS DOUBLE), NULL, CASE WHEN G = floor(G) THEN CAST(CAST(G AS BIGINT) AS VARCHAR) ELSE CAST(CAST(G AS DOUBLE) AS VARCHAR) END FROM typed WHERE G IS NOT NULL
  UNION ALL SELECT 'GS', CAST(GS AS DOUBLE), NULL, CASE WHEN GS = floor(GS) THEN CAST(CAST(GS AS BIGINT) AS VARCHAR) ELSE CAST(CAST(GS AS DOUBLE) AS VARCHAR) END FROM typed WHERE GS IS NOT NULL
  UNION ALL SELECT 'MP', CAST(MP AS DOUBLE), NULL, CASE WHEN MP = floor(MP) THEN CAST(CAST(MP AS BIGINT) AS VARCHAR) ELSE CAST(CAST(MP AS DOUBLE) AS VARCHAR) END FROM typed WHERE MP IS NOT NULL
  UNION ALL SELECT 'FG', CAST(FG AS DOUBLE), NULL, CASE WHEN FG = floor(FG) THEN CAST(CAST(FG AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG IS NOT NULL
  UNION ALL SELECT 'FGA', CAST(FGA AS DOUBLE), NULL, CASE WHEN FGA = floor(FGA) THEN CAST(CAST(FGA AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FGA AS DOUBLE) AS VARCHAR) END FROM typed WHERE FGA IS NOT NULL
  UNION ALL SELECT 'FG_PCT', CAST(FG_PCT AS DOUBLE), NULL, CASE WHEN FG_PCT = floor(FG_PCT) THEN CAST(CAST(FG_PCT AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG_PCT AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG_PCT IS NOT NULL
  UNION ALL SELECT 'FG3', CAST(FG3 AS DOUBLE), NULL, CASE WHEN FG3 = floor(FG3) THEN CAST(CAST(FG3 AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG3 AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG3 IS NOT NULL
  UNION ALL SELECT 'FG3A', CAST(FG3A AS DOUBLE), NULL, CASE WHEN FG3A = floor(FG3A) THEN CAST(CAST(FG3A AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG3A AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG3A IS NOT NULL
  UNION ALL SELECT 'FG3_PCT', CAST(FG3_PCT AS DOUBLE), NULL, CASE WHEN FG3_PCT = floor(FG3_PCT) THEN CAST(CAST(FG3_PCT AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG3_PCT AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG3_PCT IS NOT NULL
  UNION ALL SELECT 'FG2', CAST(FG2 AS DOUBLE), NULL, CASE WHEN FG2 = floor(FG2) THEN CAST(CAST(FG2 AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG2 AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG2 IS NOT NULL
  UNION ALL SELECT 'FG2A', CAST(FG2A AS DOUBLE), NULL, CASE WHEN FG2A = floor(FG2A) THEN CAST(CAST(FG2A AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG2A AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG2A IS NOT NULL
  UNION ALL SELECT 'FG2_PCT', CAST(FG2_PCT AS DOUBLE), NULL, CASE WHEN FG2_PCT = floor(FG2_PCT) THEN CAST(CAST(FG2_PCT AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FG2_PCT AS DOUBLE) AS VARCHAR) END FROM typed WHERE FG2_PCT IS NOT NULL
  UNION ALL SELECT 'EFG_PCT', CAST(EFG_PCT AS DOUBLE), NULL, CASE WHEN EFG_PCT = floor(EFG_PCT) THEN CAST(CAST(EFG_PCT AS BIGINT) AS VARCHAR) ELSE CAST(CAST(EFG_PCT AS DOUBLE) AS VARCHAR) END FROM typed WHERE EFG_PCT IS NOT NULL
  UNION ALL SELECT 'FT', CAST(FT AS DOUBLE), NULL, CASE WHEN FT = floor(FT) THEN CAST(CAST(FT AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FT AS DOUBLE) AS VARCHAR) END FROM typed WHERE FT IS NOT NULL
  UNION ALL SELECT 'FTA', CAST(FTA AS DOUBLE), NULL, CASE WHEN FTA = floor(FTA) THEN CAST(CAST(FTA AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FTA AS DOUBLE) AS VARCHAR) END FROM typed WHERE FTA IS NOT NULL
  UNION ALL SELECT 'FT_PCT', CAST(FT_PCT AS DOUBLE), NULL, CASE WHEN FT_PCT = floor(FT_PCT) THEN CAST(CAST(FT_PCT AS BIGINT) AS VARCHAR) ELSE CAST(CAST(FT_PCT AS DOUBLE) AS VARCHAR) END FROM typed WHERE FT_PCT IS NOT NULL
  UNION ALL SELECT 'ORB', CAST(ORB AS DOUBLE), NULL, CASE WHEN ORB = floor(ORB) THEN CAST(CAST(ORB AS BIGINT) AS VARCHAR) ELSE CAST(CAST(ORB AS DOUBLE) AS VARCHAR) END FROM typed WHERE ORB IS NOT NULL
  UNION ALL SELECT 'DRB', CAST(DRB AS DOUBLE), NULL, CASE WHEN DRB = floor(DRB) THEN CAST(CAST(DRB AS BIGINT) AS VARCHAR) ELSE CAST(CAST(DRB AS DOUBLE) AS VARCHAR) END FROM typed WHERE DRB IS NOT NULL
  UNION ALL SELECT 'TRB', CAST(TRB AS DOUBLE), NULL, CASE WHEN TRB = floor(TRB) THEN CAST(CAST(TRB AS BIGINT) AS VARCHAR) ELSE CAST(CAST(TRB AS DOUBLE) AS VARCHAR) END FROM typed WHERE TRB IS NOT NULL
  UNION ALL SELECT 'AST', CAST(AST AS DOUBLE), NULL, CASE WHEN AST = floor(AST) THEN CAST(CAST(AST AS BIGINT) AS VARCHAR) ELSE CAST(CAST(AST AS DOUBLE) AS VARCHAR) END FROM typed WHERE AST IS NOT NULL
  UNION ALL SELECT 'STL', CAST(STL AS DOUBLE), NULL, CASE WHEN STL = floor(STL) THEN CAST(CAST(STL AS BIGINT) AS VARCHAR) ELSE CAST(CAST(STL AS DOUBLE) AS VARCHAR) END FROM typed WHERE STL IS NOT NULL
  UNION ALL SELECT 'BLK', CAST(BLK AS DOUBLE), NULL, CASE WHEN BLK = floor(BLK) THEN CAST(CAST(BLK AS BIGINT) AS VARCHAR) ELSE CAST(CAST(BLK AS DOUBLE) AS VARCHAR) END FROM typed WHERE BLK IS NOT NULL
  UNION ALL SELECT 'TOV', CAST(TOV AS DOUBLE), NULL, CASE WHEN TOV = floor(TOV) THEN CAST(CAST(TOV AS BIGINT) AS VARCHAR) ELSE CAST(CAST(TOV AS DOUBLE) AS VARCHAR) END FROM typed WHERE TOV IS NOT NULL
  UNION ALL SELECT 'PF', CAST(PF AS DOUBLE), NULL, CASE WHEN PF = floor(PF) THEN CAST(CAST(PF AS BIGINT) AS VARCHAR) ELSE CAST(CAST(PF AS DOUBLE) AS VARCHAR) END FROM typed WHERE PF IS NOT NULL
  UNION ALL SELECT 'PTS', CAST(PTS AS DOUBLE), NULL, CASE WHEN PTS = floor(PTS) THEN CAST(CAST(PTS AS BIGINT) AS VARCHAR) ELSE CAST(CAST(PTS AS DOUBLE) AS VARCHAR) END FROM typed WHERE PTS IS NOT NULL
), counts AS (SELECT col, num, txt, text, count(*) AS k FROM long GROUP BY col, num, txt, text),
ranked AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY k DESC, num, txt) AS rn FROM counts),
names AS (SELECT unnest(['PLAYER', 'POSITION', 'AGE', 'TEAM', 'SEASON', 'G', 'GS', 'MP', 'FG', 'FGA', 'FG_PCT', 'FG3', 'FG3A', 'FG3_PCT', 'FG2', 'FG2A', 'FG2_PCT', 'EFG_PCT', 'FT', 'FTA', 'FT_PCT', 'ORB', 'DRB', 'TRB', 'AST', 'STL', 'BLK', 'TOV', 'PF', 'PTS']) AS col)
SELECT n.col AS "column", r.text AS mode, CAST(coalesce(r.k, 0) AS BIGINT) AS count
FROM names n LEFT JOIN ranked r ON r.col = n.col AND r.rn = 1
