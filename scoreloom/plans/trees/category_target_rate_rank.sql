WITH counts AS (
    SELECT
        feature, coalesce(value, '?') AS category, count(*) AS n_rows,
        count(*) FILTER (edibility = 'p') AS n_poisonous, n_poisonous / n_rows AS poisonous_share
    FROM mushrooms UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (specimen_id, edibility))))
    WHERE edibility IN ('e', 'p')
    GROUP BY feature, category
)
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY poisonous_share, category) - 1)::INTEGER AS rate_rank
FROM counts
