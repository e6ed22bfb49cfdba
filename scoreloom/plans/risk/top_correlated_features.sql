WITH loans AS (SELECT * FROM loan_applications WHERE risk_score > -100 AND risk_score < 150),
numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        loan_id, branch_id, application_date, marital_status, home_ownership_status, loan_purpose,
        employment_status, education_level, loan_approved
    ))::DOUBLE
    FROM loans
),
texts AS (
    SELECT risk_score, name, text
    FROM loans UNPIVOT INCLUDE NULLS (
        text FOR name IN (marital_status, home_ownership_status, loan_purpose, employment_status, education_level)
    )
),
levels AS (SELECT DISTINCT name, text AS level FROM texts QUALIFY text > min(text) OVER (PARTITION BY name)),
candidates AS (
    SELECT feature, x, risk_score FROM numbers UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE risk_score)))
    WHERE isfinite(x)
    UNION ALL
    SELECT name || '_' || level, (text IS NOT DISTINCT FROM level)::INTEGER, risk_score
    FROM texts JOIN levels USING (name)
),
measured AS (SELECT feature, count(*) AS n_rows, corr(x, risk_score) AS r FROM candidates GROUP BY feature)
SELECT feature, row_number() OVER (ORDER BY round(abs(r), 12) DESC, feature)::INTEGER AS strength_rank, n_rows, r
FROM measured
WHERE isfinite(r)
QUALIFY strength_rank <= 30
