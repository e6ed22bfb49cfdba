WITH pairs (column_a, column_b, a, b) AS (
    SELECT 'stress_level', 'cognitive_function', stress_level, cognitive_function FROM health_survey
    UNION ALL SELECT 'height_cm', 'weight_kg', height_cm, weight_kg FROM health_survey
    UNION ALL SELECT 'vision_sharpness', 'hearing_ability', vision_sharpness, hearing_ability FROM health_survey
)
SELECT
    column_a, column_b,
    count(*) FILTER (isfinite(a) AND isfinite(b)) AS n_rows,
    nullif(corr(a, b) FILTER (isfinite(a) AND isfinite(b)), 'nan'::DOUBLE) AS r,
    CASE WHEN r > 0.3 THEN 'positive' WHEN r < -0.3 THEN 'negative' ELSE 'weak' END AS relation
FROM pairs
GROUP BY column_a, column_b
