WITH pairs AS (
    SELECT 'stress_level' AS column_a, 'cognitive_function' AS column_b, stress_level AS a, cognitive_function AS b
    FROM health_survey
    UNION ALL SELECT 'height_cm', 'weight_kg', height_cm, weight_kg FROM health_survey
    UNION ALL SELECT 'vision_sharpness', 'hearing_ability', vision_sharpness, hearing_ability FROM health_survey
),
placed AS (
    SELECT
        column_a, column_b,
        coalesce(50 * (a - min(a) OVER w) / nullif(max(a) OVER w - min(a) OVER w, 0), 0) AS i,
        coalesce(50 * (b - min(b) OVER w) / nullif(max(b) OVER w - min(b) OVER w, 0), 0) AS j
    FROM pairs
    WHERE isfinite(a) AND isfinite(b)
    WINDOW w AS (PARTITION BY column_a)
)
SELECT
    column_a, column_b, least(49, floor(i))::INTEGER AS bin_a, least(49, floor(j))::INTEGER AS bin_b,
    count(*) AS n_points
FROM placed
GROUP BY ALL
