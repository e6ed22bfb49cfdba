WITH numbers AS (
    SELECT loan_id, COLUMNS(* EXCLUDE (
        loan_id, branch_id, application_date, marital_status, home_ownership_status, loan_purpose,
        employment_status, education_level, risk_score
    ))::DOUBLE
    FROM loan_applications
),
cells AS (SELECT * FROM numbers UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE loan_id))) WHERE isfinite(x)),
pairs AS (SELECT a.name || '|' || b.name AS pair, a.x AS a, b.x AS b FROM cells a JOIN cells b USING (loan_id)),
placed AS (
    SELECT
        pair,
        coalesce(50 * (a - min(a) OVER w) / nullif(max(a) OVER w - min(a) OVER w, 0), 0) AS i,
        coalesce(50 * (b - min(b) OVER w) / nullif(max(b) OVER w - min(b) OVER w, 0), 0) AS j
    FROM pairs
    WHERE pair IN ('annual_income|loan_amount', 'credit_score|interest_rate', 'debt_to_income_ratio|loan_amount')
    WINDOW w AS (PARTITION BY pair)
)
SELECT 'classes' AS section, loan_approved::VARCHAR AS item, count(*)::DOUBLE AS value
FROM loan_applications WHERE loan_approved IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'matrix', pair, nullif(corr(a, b), 'nan'::DOUBLE) FROM pairs GROUP BY pair
UNION ALL SELECT pair, least(49, floor(i))::INTEGER || '|' || least(49, floor(j))::INTEGER, count(*)
FROM placed GROUP BY ALL
