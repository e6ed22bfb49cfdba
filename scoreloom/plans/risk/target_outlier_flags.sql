WITH loans AS (
    SELECT
        loan_id,
        if(isfinite(risk_score), risk_score, NULL) AS x,
        if(x > -100 AND x < 150, x, NULL) AS plausible,
        [*COLUMNS(* EXCLUDE (
            loan_id, branch_id, application_date, marital_status, home_ownership_status, loan_purpose,
            employment_status, education_level, loan_approved
        ))]::DOUBLE[] AS numbers,
        application_date || marital_status || home_ownership_status || loan_purpose || employment_status
            || education_level AS texts
    FROM loan_applications
),
limits AS (
    SELECT
        *,
        quantile_cont(plausible, [0.005, 0.995]) OVER () AS trimmed,
        quantile_cont(x, [0.01, 0.25, 0.75, 0.99]) OVER () AS q
    FROM loans
)
SELECT
    loan_id,
    (x BETWEEN -1000 AND 1000) IS NOT FALSE AS in_wide_range,
    (x BETWEEN 0 AND 150) IS NOT FALSE AS in_valid_range,
    plausible IS NOT NULL AS in_open_range,
    (plausible BETWEEN trimmed[1] AND trimmed[2]) IS TRUE AS in_trimmed_range,
    (x > q[1] AND x < q[4]) IS TRUE AS in_inner_quantiles,
    (x BETWEEN q[2] - 1.5 * (q[3] - q[2]) AND q[3] + 1.5 * (q[3] - q[2])) IS NOT FALSE AS in_fences,
    texts IS NOT NULL AND len([n FOR n IN numbers IF isfinite(n)]) = len(numbers) AS is_complete
FROM limits
