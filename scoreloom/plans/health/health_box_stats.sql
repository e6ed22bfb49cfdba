WITH measured AS (
    SELECT measure, income_level, x
    FROM health_survey UNPIVOT (x FOR measure IN (stress_level, cognitive_function))
    WHERE isfinite(x) AND income_level IS NOT NULL
),
boxes AS (
    SELECT
        measure, income_level,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM measured
    GROUP BY measure, income_level
)
SELECT
    measure, income_level, count(*) AS n_rows, q1, median, q3,
    least(q1, min(x) FILTER (x >= low_fence)) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= high_fence)) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM measured JOIN boxes USING (measure, income_level)
GROUP BY measure, income_level, q1, median, q3
