SELECT
    model_name, scored_at::DATE AS score_date,
    count(*) FILTER (loan_approved = 1 AND approval_prob >= 0.5) AS tp,
    count(*) FILTER (loan_approved = 0 AND approval_prob >= 0.5) AS fp,
    count(*) FILTER (loan_approved = 1 AND approval_prob < 0.5) AS fn,
    count(*) FILTER (loan_approved = 0 AND approval_prob < 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision,
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
FROM outside_scores JOIN loan_applications USING (loan_id)
WHERE isfinite(approval_prob) AND loan_approved IN (0, 1)
GROUP BY model_name, score_date
