-- Labeled wines split 75/25 by the seeded hash md5('123:' || every column as text), so repeated rows stay together.
WITH w AS (
  SELECT fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol,
         CASE WHEN quality IS NULL THEN NULL WHEN quality >= 7 THEN 1 ELSE 0 END AS quality,
         CASE WHEN color = 'red' THEN 1 ELSE 0 END AS is_red
  FROM wine_samples WHERE color IN ('red', 'white')
)
SELECT *, CASE WHEN ('0x' || substr(md5('123:' || CASE WHEN fixed_acidity IS NULL THEN chr(0) WHEN NOT isfinite(fixed_acidity) THEN 'NaN' ELSE CAST(fixed_acidity AS VARCHAR) END || ':' || CASE WHEN volatile_acidity IS NULL THEN chr(0) WHEN NOT isfinite(volatile_acidity) THEN 'NaN' ELSE CAST(volatile_acidity AS VARCHAR) END || ':' || CASE WHEN citric_acid IS NULL THEN chr(0) WHEN NOT isfinite(citric_acid) THEN 'NaN' ELSE CAST(citric_acid AS VARCHAR) END || ':' || CASE WHEN residual_sugar IS NULL THEN chr(0) WHEN NOT isfinite(residual_sugar) THEN 'NaN' ELSE CAST(residual_sugar AS VARCHAR) END || ':' || CASE WHEN chlorides IS NULL THEN chr(0) WHEN NOT isfinite(chlorides) THEN 'NaN' ELSE CAST(chlorides AS VARCHAR) END || ':' || CASE WHEN free_sulfur_dioxide IS NULL THEN chr(0) WHEN NOT isfinite(free_sulfur_dioxide) THEN 'NaN' ELSE CAST(free_sulfur_dioxide AS VARCHAR) END || ':' || CASE WHEN total_sulfur_dioxide IS NULL THEN chr(0) WHEN NOT isfinite(total_sulfur_dioxide) THEN 'NaN' ELSE CAST(total_sulfur_dioxide AS VARCHAR) END || ':' || CASE WHEN density IS NULL THEN chr(0) WHEN NOT isfinite(density) THEN 'NaN' ELSE CAST(density AS VARCHAR) END || ':' || CASE WHEN pH IS NULL THEN chr(0) WHEN NOT isfinite(pH) THEN 'NaN' ELSE CAST(pH AS VARCHAR) END || ':' || CASE WHEN sulphates IS NULL THEN chr(0) WHEN NOT isfinite(sulphates) THEN 'NaN' ELSE CAST(sulphates AS VARCHAR) END || ':' || CASE WHEN alcohol IS NULL THEN chr(0) WHEN NOT isfinite(alcohol) THEN 'NaN' ELSE CAST(alcohol AS VARCHAR) END || ':' || coalesce(CAST(quality AS VARCHAR), chr(0)) || ':' || coalesce(CAST(is_red AS VARCHAR), chr(0))), 1, 13))::BIGINT / 4503599627370496.0 < 0.75 THEN 'train' ELSE 'test' END AS split
FROM w
