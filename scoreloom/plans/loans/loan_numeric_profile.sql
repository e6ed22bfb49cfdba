WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (
        loan_id, branch_id, application_date, marital_status, home_ownership_status, loan_purpose,
        employment_status, education_level, loan_approved
    ))::DOUBLE
    FROM loan_applications
),
cells AS (
    SELECT column_name, if(isfinite(raw), raw, NULL) AS x
    FROM numbers UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value, bool_and(x IS NOT DISTINCT FROM 0) AS all_zero
FROM cells
GROUP BY column_name
