-- Per wine column: whether any value is missing (NULL, or NaN in a measurement) and how many.
SELECT 'color' AS "column", count(*) FILTER (WHERE color IS NULL) > 0 AS has_missing, CAST(count(*) FILTER (WHERE color IS NULL) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'fixed_acidity' AS "column", count(*) FILTER (WHERE fixed_acidity IS NULL OR NOT isfinite(fixed_acidity)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE fixed_acidity IS NULL OR NOT isfinite(fixed_acidity)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'volatile_acidity' AS "column", count(*) FILTER (WHERE volatile_acidity IS NULL OR NOT isfinite(volatile_acidity)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE volatile_acidity IS NULL OR NOT isfinite(volatile_acidity)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'citric_acid' AS "column", count(*) FILTER (WHERE citric_acid IS NULL OR NOT isfinite(citric_acid)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE citric_acid IS NULL OR NOT isfinite(citric_acid)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'residual_sugar' AS "column", count(*) FILTER (WHERE residual_sugar IS NULL OR NOT isfinite(residual_sugar)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE residual_sugar IS NULL OR NOT isfinite(residual_sugar)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'chlorides' AS "column", count(*) FILTER (WHERE chlorides IS NULL OR NOT isfinite(chlorides)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE chlorides IS NULL OR NOT isfinite(chlorides)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'free_sulfur_dioxide' AS "column", count(*) FILTER (WHERE free_sulfur_dioxide IS NULL OR NOT isfinite(free_sulfur_dioxide)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE free_sulfur_dioxide IS NULL OR NOT isfinite(free_sulfur_dioxide)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'total_sulfur_dioxide' AS "column", count(*) FILTER (WHERE total_sulfur_dioxide IS NULL OR NOT isfinite(total_sulfur_dioxide)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE total_sulfur_dioxide IS NULL OR NOT isfinite(total_sulfur_dioxide)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'density' AS "column", count(*) FILTER (WHERE density IS NULL OR NOT isfinite(density)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE density IS NULL OR NOT isfinite(density)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'pH' AS "column", count(*) FILTER (WHERE pH IS NULL OR NOT isfinite(pH)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE pH IS NULL OR NOT isfinite(pH)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'sulphates' AS "column", count(*) FILTER (WHERE sulphates IS NULL OR NOT isfinite(sulphates)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE sulphates IS NULL OR NOT isfinite(sulphates)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'alcohol' AS "column", count(*) FILTER (WHERE alcohol IS NULL OR NOT isfinite(alcohol)) > 0 AS has_missing, CAST(count(*) FILTER (WHERE alcohol IS NULL OR NOT isfinite(alcohol)) AS BIGINT) AS missing FROM wine_samples
UNION ALL SELECT 'quality' AS "column", count(*) FILTER (WHERE quality IS NULL) > 0 AS has_missing, CAST(count(*) FILTER (WHERE quality IS NULL) AS BIGINT) AS missing FROM wine_samples
