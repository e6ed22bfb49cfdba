WITH kept AS (SELECT * FROM loan_applications WHERE (isfinite(risk_score) AND abs(risk_score) > 1000) IS NOT TRUE),
numbers AS (
    SELECT loan_id, COLUMNS(* EXCLUDE (
        loan_id, branch_id, application_date, marital_status, home_ownership_status, loan_purpose,
        employment_status, education_level, loan_approved
    ))::DOUBLE
    FROM kept
),
raw_cells AS (SELECT * FROM numbers UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE loan_id)))),
cells AS (SELECT * FROM raw_cells WHERE isfinite(x)),
target AS (SELECT x, min(x) OVER () AS low, max(x) OVER () AS high FROM cells WHERE name = 'risk_score'),
correlations AS (
    SELECT a.name AS a, b.name AS b, nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (loan_id)
    GROUP BY ALL
),
strongest AS (SELECT a FROM correlations WHERE b = 'risk_score' ORDER BY abs(r) DESC NULLS LAST, a LIMIT 11),
nulls AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM kept) ON COLUMNS(*) INTO NAME name VALUE n),
summary AS (
    SELECT
        avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM target
)
SELECT 'rows' AS section, 'kept' AS item, count(*)::DOUBLE AS value FROM kept
UNION ALL SELECT 'rows', 'dropped', count(*) - (SELECT count(*) FROM kept) FROM loan_applications
UNION ALL SELECT 'missing', name, n + (SELECT count(*) FROM raw_cells WHERE name = nulls.name AND NOT isfinite(x))
    FROM nulls
UNION ALL SELECT 'target', item, value FROM summary UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'histogram', bin::VARCHAR, count(x)
    FROM range(50) bins(bin) LEFT JOIN target ON bin = if(low = high, 0, least(49, floor(50 * (x - low) / (high - low))))
    GROUP BY bin
UNION ALL SELECT 'correlation', a, r FROM correlations WHERE b = 'risk_score' AND a <> b
UNION ALL SELECT 'matrix', a || '|' || b, r FROM correlations WHERE a IN (FROM strongest) AND b IN (FROM strongest)
