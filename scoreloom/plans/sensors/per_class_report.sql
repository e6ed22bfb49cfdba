WITH classes AS (
    SELECT
        split_name, class::INTEGER AS class,
        count(*) FILTER (activity = class) AS n_true,
        count(*) FILTER (device_guess = class) AS n_guessed,
        count(*) FILTER (activity = device_guess) AS n_right,
        n_right / greatest(n_guessed, 1) AS precision,
        n_right / greatest(n_true, 1) AS recall
    FROM sensor_windows JOIN range(1, 7) t(class) ON class IN (activity, device_guess)
    WHERE activity BETWEEN 1 AND 6 AND device_guess BETWEEN 1 AND 6
    GROUP BY split_name, class
)
SELECT
    * RENAME (class AS activity),
    row_number() OVER (PARTITION BY split_name ORDER BY precision, class) = 1 AS worst_precision,
    row_number() OVER (PARTITION BY split_name ORDER BY recall, class) = 1 AS worst_recall
FROM classes
