WITH pairs AS (
    SELECT model_name, loan_approved AS y, approval_prob AS p
    FROM outside_scores JOIN loan_applications USING (loan_id)
    WHERE isfinite(approval_prob) AND loan_approved IN (0, 1)
),
points (model_name, point_no, threshold, true_positives, false_positives) AS (
    SELECT model_name, row_number() OVER w, p, (sum(sum(y)) OVER w)::BIGINT, (sum(sum(1 - y)) OVER w)::BIGINT
    FROM pairs
    GROUP BY model_name, p
    WINDOW w AS (PARTITION BY model_name ORDER BY p DESC)
    UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM pairs
)
SELECT
    *,
    true_positives / nullif(max(true_positives) OVER (PARTITION BY model_name), 0) AS recall,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY model_name), 0) AS false_positive_rate,
    if(point_no = 0, 1, true_positives / (true_positives + false_positives)) AS precision
FROM points
