-- Typed player stat lines: AGE int, statistics double (unparseable -> NULL), count of cells that failed.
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
