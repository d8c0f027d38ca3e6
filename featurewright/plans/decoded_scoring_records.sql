-- Decoded wine scoring records: one row per record of each decodable split or columnar payload.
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
), vals AS (SELECT * FROM split_vals UNION ALL SELECT * FROM col_vals)
SELECT request_id, CAST(record AS INTEGER) AS record, received_at,

    CASE WHEN json_type(v0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v0 AS DOUBLE) END AS fixed_acidity,
    CASE WHEN json_type(v1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v1 AS DOUBLE) END AS volatile_acidity,
    CASE WHEN json_type(v2) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v2 AS DOUBLE) END AS citric_acid,
    CASE WHEN json_type(v3) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v3 AS DOUBLE) END AS residual_sugar,
    CASE WHEN json_type(v4) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v4 AS DOUBLE) END AS chlorides,
    CASE WHEN json_type(v5) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v5 AS DOUBLE) END AS free_sulfur_dioxide,
    CASE WHEN json_type(v6) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v6 AS DOUBLE) END AS total_sulfur_dioxide,
    CASE WHEN json_type(v7) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v7 AS DOUBLE) END AS density,
    CASE WHEN json_type(v8) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v8 AS DOUBLE) END AS pH,
    CASE WHEN json_type(v9) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v9 AS DOUBLE) END AS sulphates,
    CASE WHEN json_type(v10) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v10 AS DOUBLE) END AS alcohol,
    CASE WHEN json_type(v11) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v11 AS DOUBLE) END AS is_red,
  CAST(CASE WHEN v0 IS NOT NULL AND json_type(v0) <> 'NULL' AND NOT (json_type(v0) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v1 IS NOT NULL AND json_type(v1) <> 'NULL' AND NOT (json_type(v1) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v2 IS NOT NULL AND json_type(v2) <> 'NULL' AND NOT (json_type(v2) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v3 IS NOT NULL AND json_type(v3) <> 'NULL' AND NOT (json_type(v3) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v4 IS NOT NULL AND json_type(v4) <> 'NULL' AND NOT (json_type(v4) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v5 IS NOT NULL AND json_type(v5) <> 'NULL' AND NOT (json_type(v5) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v6 IS NOT NULL AND json_type(v6) <> 'NULL' AND NOT (json_type(v6) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v7 IS NOT NULL AND json_type(v7) <> 'NULL' AND NOT (json_type(v7) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v8 IS NOT NULL AND json_type(v8) <> 'NULL' AND NOT (json_type(v8) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v9 IS NOT NULL AND json_type(v9) <> 'NULL' AND NOT (json_type(v9) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v10 IS NOT NULL AND json_type(v10) <> 'NULL' AND NOT (json_type(v10) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END + CASE WHEN v11 IS NOT NULL AND json_type(v11) <> 'NULL' AND NOT (json_type(v11) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) THEN 1 ELSE 0 END AS INTEGER) AS bad_values
FROM vals
