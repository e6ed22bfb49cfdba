WITH counts AS (
    SELECT column_name, value, count(*) AS n_rows
    FROM health_survey UNPIVOT (value FOR column_name IN (
        gender, physical_activity, smoking_status, alcohol_consumption, diet, chronic_diseases, medication_use,
        family_history, mental_health, sleep_pattern, education_level, income_level
    ))
    GROUP BY ALL
)
SELECT
    *,
    n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS frequency_rank
FROM counts
