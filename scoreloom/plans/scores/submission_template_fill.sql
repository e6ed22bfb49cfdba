WITH latest AS (
    SELECT DISTINCT ON (loan_id) * FROM outside_scores
    WHERE isfinite(approval_prob) AND approval_prob BETWEEN 0 AND 1
    ORDER BY loan_id, scored_at DESC, approval_prob DESC
)
SELECT loan_id, approval_prob AS loan_approved, scored_at
FROM submission_template LEFT JOIN latest USING (loan_id)
