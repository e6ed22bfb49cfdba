WITH cuts AS (
    SELECT
        feature, (x + lead(x) OVER w) / 2 AS threshold,
        (sum(count(*)) OVER w)::BIGINT AS n_left,
        (sum(count(*)) OVER above)::BIGINT AS n_right,
        sum(sum(uns)) OVER w / n_left AS p_left,
        sum(sum(uns)) OVER above / n_right AS p_right
    FROM students UNPIVOT (x FOR feature IN (stg, scg, str, lpr, peg))
    WHERE isfinite(x) AND uns IN (0, 1)
    GROUP BY feature, x
    WINDOW
        w AS (PARTITION BY feature ORDER BY x),
        above AS (PARTITION BY feature ORDER BY x ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
scored AS (
    SELECT
        feature, n_left, n_right, threshold,
        -2 * (n_left * p_left * (1 - p_left) + n_right * p_right * (1 - p_right)) / (n_left + n_right) AS gini,
        gini >= max(gini) OVER (PARTITION BY feature) - 1e-12 AS is_tied
    FROM cuts
    WHERE threshold IS NOT NULL
)
SELECT * EXCLUDE is_tied, n_left = min(n_left) FILTER (is_tied) OVER (PARTITION BY feature) AS is_best
FROM scored
