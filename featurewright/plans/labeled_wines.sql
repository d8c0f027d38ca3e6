-- Red and white samples with an is_red flag and a high-quality label (quality >= 7).
SELECT fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, pH, sulphates, alcohol,
       CASE WHEN quality IS NULL THEN NULL WHEN quality >= 7 THEN 1 ELSE 0 END AS quality,
       CASE WHEN color = 'red' THEN 1 ELSE 0 END AS is_red
FROM wine_samples WHERE color IN ('red', 'white')
