-- Per wine model input column: decoded records, decodable requests lacking it, JSON nulls and values not fitting its type.
WITH p AS (
  SELECT request_id, received_at, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS j
  FROM scoring_requests
), forms AS (
  SELECT *,
    CASE WHEN json_type(j, '$.columns') = 'ARRAY' AND json_type(j, '$.data') = 'ARRAY'
              AND list_bool_and(list_transform(json_extract(j, '$.data[*]'), lambda x: json_type(x) = 'ARRAY'))
              IS NOT FALSE THEN 'split'
         WHEN json_type(j, '$.inputs') = 'OBJECT'
              AND list_bool_and(list_transform(json_keys(j, '$.inputs'), lambda k: json_type(j, '$.inputs."' || k || '"') = 'ARRAY')) IS NOT FALSE
              AND len(list_distinct(list_transform(json_keys(j, '$.inputs'), lambda k: json_array_length(j, '$.inputs."' || k || '"')))) <= 1
         THEN 'columnar' END AS form
  FROM p
), split_rows AS (
  SELECT request_id, received_at, CAST(json_extract_string(j, '$.columns[*]') AS VARCHAR[]) AS cols,
         unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS record, j
  FROM forms WHERE form = 'split'
), split_vals AS (
  SELECT request_id, received_at, record,
    CASE WHEN list_position(cols, 'fixed_acidity') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'fixed_acidity') - 1) || ']') END AS v0,
    CASE WHEN list_position(cols, 'volatile_acidity') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'volatile_acidity') - 1) || ']') END AS v1,
    CASE WHEN list_position(cols, 'citric_acid') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'citric_acid') - 1) || ']') END AS v2,
    CASE WHEN list_position(cols, 'residual_sugar') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'residual_sugar') - 1) || ']') END AS v3,
    CASE WHEN list_position(cols, 'chlorides') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'chlorides') - 1) || ']') END AS v4,
    CASE WHEN list_position(cols, 'free_sulfur_dioxide') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'free_sulfur_dioxide') - 1) || ']') END AS v5,
    CASE WHEN list_position(cols, 'total_sulfur_dioxide') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'total_sulfur_dioxide') - 1) || ']') END AS v6,
    CASE WHEN list_position(cols, 'density') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'density') - 1) || ']') END AS v7,
    CASE WHEN list_position(cols, 'pH') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'pH') - 1) || ']') END AS v8,
    CASE WHEN list_position(cols, 'sulphates') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'sulphates') - 1) || ']') END AS v9,
    CASE WHEN list_position(cols, 'alcohol') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'alcohol') - 1) || ']') END AS v10,
    CASE WHEN list_position(cols, 'is_red') > 0 THEN json_extract(row_json, '$[' || (list_position(cols, 'is_red') - 1) || ']') END AS v11
  FROM (SELECT *, json_extract(j, '$.data[' || record || ']') AS row_json FROM split_rows)
), col_rows AS (
  SELECT request_id, received_at, j AS payload,
         unnest(range(coalesce((SELECT CAST(max(json_array_length(j, '$.inputs."' || k || '"')) AS BIGINT) FROM (SELECT unnest(json_keys(j, '$.inputs')) AS k)), 0))) AS i
  FROM forms WHERE form = 'columnar'
), col_vals AS (
  SELECT request_id, received_at, i AS record,
    json_extract(payload, '$.inputs."fixed_acidity"[' || i || ']') AS v0,
    json_extract(payload, '$.inputs."volatile_acidity"[' || i || ']') AS v1,
    json_extract(payload, '$.inputs."citric_acid"[' || i || ']') AS v2,
    json_extract(payload, '$.inputs."residual_sugar"[' || i || ']') AS v3,
    json_extract(payload, '$.inputs."chlorides"[' || i || ']') AS v4,
    json_extract(payload, '$.inputs."free_sulfur_dioxide"[' || i || ']') AS v5,
    json_extract(payload, '$.inputs."total_sulfur_dioxide"[' || i || ']') AS v6,
    json_extract(payload, '$.inputs."density"[' || i || ']') AS v7,
    json_extract(payload, '$.inputs."pH"[' || i || ']') AS v8,
    json_extract(payload, '$.inputs."sulphates"[' || i || ']') AS v9,
    json_extract(payload, '$.inputs."alcohol"[' || i || ']') AS v10,
    json_extract(payload, '$.inputs."is_red"[' || i || ']') AS v11
  FROM col_rows
), vals AS (SELECT * FROM split_vals UNION ALL SELECT * FROM col_vals),
has AS (
  SELECT
    coalesce(list_position(cols, 'fixed_acidity'), 0) > 0 AS h0,
    coalesce(list_position(cols, 'volatile_acidity'), 0) > 0 AS h1,
    coalesce(list_position(cols, 'citric_acid'), 0) > 0 AS h2,
    coalesce(list_position(cols, 'residual_sugar'), 0) > 0 AS h3,
    coalesce(list_position(cols, 'chlorides'), 0) > 0 AS h4,
    coalesce(list_position(cols, 'free_sulfur_dioxide'), 0) > 0 AS h5,
    coalesce(list_position(cols, 'total_sulfur_dioxide'), 0) > 0 AS h6,
    coalesce(list_position(cols, 'density'), 0) > 0 AS h7,
    coalesce(list_position(cols, 'pH'), 0) > 0 AS h8,
    coalesce(list_position(cols, 'sulphates'), 0) > 0 AS h9,
    coalesce(list_position(cols, 'alcohol'), 0) > 0 AS h10,
    coalesce(list_position(cols, 'is_red'), 0) > 0 AS h11
  FROM forms, (SELECT CAST(json_extract_string(j, '$.columns[*]') AS VARCHAR[]) AS cols) c WHERE form = 'split'
  UNION ALL
  SELECT
    json_type(j, '$.inputs."fixed_acidity"') IS NOT NULL AS h0,
    json_type(j, '$.inputs."volatile_acidity"') IS NOT NULL AS h1,
    json_type(j, '$.inputs."citric_acid"') IS NOT NULL AS h2,
    json_type(j, '$.inputs."residual_sugar"') IS NOT NULL AS h3,
    json_type(j, '$.inputs."chlorides"') IS NOT NULL AS h4,
    json_type(j, '$.inputs."free_sulfur_dioxide"') IS NOT NULL AS h5,
    json_type(j, '$.inputs."total_sulfur_dioxide"') IS NOT NULL AS h6,
    json_type(j, '$.inputs."density"') IS NOT NULL AS h7,
    json_type(j, '$.inputs."pH"') IS NOT NULL AS h8,
    json_type(j, '$.inputs."sulphates"') IS NOT NULL AS h9,
    json_type(j, '$.inputs."alcohol"') IS NOT NULL AS h10,
    json_type(j, '$.inputs."is_red"') IS NOT NULL AS h11
  FROM forms WHERE form = 'columnar'
), report AS (
SELECT 0 AS pos, 'fixed_acidity' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h0) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v0 IS NOT NULL AND json_type(v0) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v0 IS NOT NULL AND json_type(v0) <> 'NULL' AND NOT json_type(v0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 1 AS pos, 'volatile_acidity' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h1) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v1 IS NOT NULL AND json_type(v1) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v1 IS NOT NULL AND json_type(v1) <> 'NULL' AND NOT json_type(v1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 2 AS pos, 'citric_acid' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h2) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v2 IS NOT NULL AND json_type(v2) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v2 IS NOT NULL AND json_type(v2) <> 'NULL' AND NOT json_type(v2) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 3 AS pos, 'residual_sugar' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h3) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v3 IS NOT NULL AND json_type(v3) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v3 IS NOT NULL AND json_type(v3) <> 'NULL' AND NOT json_type(v3) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 4 AS pos, 'chlorides' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h4) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v4 IS NOT NULL AND json_type(v4) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v4 IS NOT NULL AND json_type(v4) <> 'NULL' AND NOT json_type(v4) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 5 AS pos, 'free_sulfur_dioxide' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h5) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v5 IS NOT NULL AND json_type(v5) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v5 IS NOT NULL AND json_type(v5) <> 'NULL' AND NOT json_type(v5) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 6 AS pos, 'total_sulfur_dioxide' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h6) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v6 IS NOT NULL AND json_type(v6) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v6 IS NOT NULL AND json_type(v6) <> 'NULL' AND NOT json_type(v6) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 7 AS pos, 'density' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h7) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v7 IS NOT NULL AND json_type(v7) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v7 IS NOT NULL AND json_type(v7) <> 'NULL' AND NOT json_type(v7) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 8 AS pos, 'pH' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h8) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v8 IS NOT NULL AND json_type(v8) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v8 IS NOT NULL AND json_type(v8) <> 'NULL' AND NOT json_type(v8) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 9 AS pos, 'sulphates' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h9) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v9 IS NOT NULL AND json_type(v9) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v9 IS NOT NULL AND json_type(v9) <> 'NULL' AND NOT json_type(v9) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 10 AS pos, 'alcohol' AS "column", 'double' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h10) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v10 IS NOT NULL AND json_type(v10) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v10 IS NOT NULL AND json_type(v10) <> 'NULL' AND NOT json_type(v10) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) FROM vals) AS bad_values
UNION ALL SELECT 11 AS pos, 'is_red' AS "column", 'int' AS type,
       (SELECT count(*) FROM vals) AS records,
       (SELECT count(*) FILTER (WHERE NOT h11) FROM has) AS requests_missing,
       (SELECT count(*) FILTER (WHERE v11 IS NOT NULL AND json_type(v11) = 'NULL') FROM vals) AS null_values,
       (SELECT count(*) FILTER (WHERE v11 IS NOT NULL AND json_type(v11) <> 'NULL' AND NOT (json_type(v11) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND CAST(v11 AS DOUBLE) = floor(CAST(v11 AS DOUBLE)))) FROM vals) AS bad_values
)
SELECT "column", type, CAST(records AS BIGINT) AS records, CAST(requests_missing AS BIGINT) AS requests_missing,
       CAST(null_values AS BIGINT) AS null_values, CAST(bad_values AS BIGINT) AS bad_values
FROM report
