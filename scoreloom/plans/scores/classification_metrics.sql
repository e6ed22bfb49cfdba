WITH pairs AS (
    SELECT model_name, loan_approved AS y, approval_prob AS p
    FROM outside_scores JOIN loan_applications USING (loan_id)
    WHERE isfinite(approval_prob) AND loan_approved IN (0, 1)
),
ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM pairs
    WINDOW w AS (PARTITION BY model_name ORDER BY p)
),
counts AS (
    SELECT
        model_name, count(*) AS n_pairs, avg(((p >= 0.5) = (y = 1))::INTEGER) AS accuracy,
        coalesce(avg(y) FILTER (p >= 0.5), 0) AS precision,
        coalesce(avg((p >= 0.5)::INTEGER) FILTER (y = 1), 0) AS recall,
        (avg(mid_rank) FILTER (y = 1) - (sum(y) + 1) / 2) / nullif(sum(1 - y), 0) AS roc_auc
    FROM ranked
    GROUP BY model_name
),
points AS (
    SELECT model_name, p, sum(y) AS gained, sum(sum(y)) OVER w / sum(count(*)) OVER w AS height
    FROM pairs
    GROUP BY model_name, p
    WINDOW w AS (PARTITION BY model_name ORDER BY p DESC)
),
areas AS (
    SELECT model_name, sum(gained * (height + height_before) / 2) / nullif(sum(gained), 0) AS pr_auc
    FROM (SELECT *, lag(height, 1, 1) OVER (PARTITION BY model_name ORDER BY p DESC) AS height_before FROM points)
    GROUP BY model_name
)
SELECT
    model_name, n_pairs, accuracy, precision, recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, roc_auc, pr_auc
FROM counts JOIN areas USING (model_name)
