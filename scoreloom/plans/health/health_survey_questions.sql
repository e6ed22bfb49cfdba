WITH answers AS (
    SELECT
        gender, income_level, physical_activity, chronic_diseases,
        if(isfinite(age), age, NULL) AS age,
        if(isfinite(bmi), bmi, NULL) AS bmi,
        if(isfinite(weight_kg), weight_kg, NULL) AS weight,
        if(isfinite(stress_level), stress_level, NULL) AS stress,
        if(isfinite(cholesterol), cholesterol, NULL) AS cholesterol,
        if(isfinite(cognitive_function), cognitive_function, NULL) AS cognition,
        if(isfinite(sun_exposure), sun_exposure, NULL) AS sun,
        CASE WHEN regexp_full_match(blood_pressure, ' *[0-9]+ */ *[0-9]+ *')
            THEN split_part(blood_pressure, '/', 1)::DOUBLE END AS systolic
    FROM health_survey
),
figures (question, value_a, value_b) AS (
    SELECT 1, avg(weight), NULL::DOUBLE FROM answers
    UNION ALL SELECT 2, count(*) FILTER (gender = 'Male'), count(*) FILTER (gender = 'Female') FROM answers
    UNION ALL SELECT 3, avg(systolic) FILTER (stress > 70), avg(systolic) FILTER (stress <= 30) FROM answers
    UNION ALL SELECT 4, avg(cholesterol) FILTER (gender = 'Female'), avg(cholesterol) FILTER (gender = 'Male')
        FROM answers
    UNION ALL SELECT 5, avg(cognition) FILTER (age <= 30), avg(cognition) FILTER (age >= 60)
        FROM answers WHERE gender = 'Female'
    UNION ALL SELECT 6, max(mean), min(mean) FROM (
        SELECT avg(weight) AS mean FROM answers
        WHERE age > 50 AND physical_activity IS NOT NULL GROUP BY physical_activity
    )
    UNION ALL SELECT 7, min(weight) FILTER (income_level = 'Low'), min(weight) FILTER (income_level = 'High')
        FROM answers WHERE gender = 'Male'
    UNION ALL SELECT 8, count(*) FILTER (bmi >= 75), count(*) FILTER (bmi BETWEEN 30 AND 60)
        FROM answers WHERE chronic_diseases IS NOT NULL
    UNION ALL SELECT 9, count(*) FILTER (income_level = 'High'), count(*) FILTER (income_level = 'Low')
        FROM answers WHERE physical_activity IS NULL OR physical_activity <> 'Low'
    UNION ALL SELECT 10, count(*) FILTER (income_level = 'High') / nullif(count(*), 0), count(*)
        FROM answers WHERE gender = 'Male' AND sun > (SELECT median(sun) FROM answers)
)
SELECT
    *,
    CASE
        WHEN question = 2 THEN abs(value_a / nullif(value_b, 0) - 1) < 1e-6
        WHEN question IN (4, 5) THEN value_a - value_b > 10
        WHEN question = 6 THEN value_a - value_b > 5
        WHEN question < 10 THEN value_a > value_b
    END AS answer
FROM figures
