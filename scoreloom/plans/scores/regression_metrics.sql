WITH pairs AS (
    SELECT model_name, risk_score AS y, predicted_risk AS p
    FROM outside_scores JOIN loan_applications USING (loan_id)
    WHERE isfinite(predicted_risk) AND risk_score > -100 AND risk_score < 150
)
SELECT
    model_name, count(*) AS n_pairs, avg((y - p) ** 2) AS mse, avg(abs(y - p)) AS mae,
    if(min(y) = max(y), 0, 1 - mse / var_pop(y)) AS r2,
    coalesce(100 * avg(abs((y - p) / y)) FILTER (y <> 0), 0) AS mape
FROM pairs
GROUP BY model_name
