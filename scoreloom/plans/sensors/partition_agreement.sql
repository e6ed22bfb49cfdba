WITH companions AS (
    SELECT
        subject_id,
        count(*) OVER (PARTITION BY subject_id) - 1 AS t,
        count(*) OVER (PARTITION BY subject_id, activity) - 1 AS a,
        count(*) OVER (PARTITION BY subject_id, device_guess) - 1 AS b,
        count(*) OVER (PARTITION BY subject_id, activity, device_guess) - 1 AS c
    FROM sensor_windows
    WHERE activity IS NOT NULL AND device_guess IS NOT NULL
),
pairs AS (
    SELECT subject_id, count(*) AS n_windows, sum(t) / 2 AS t, sum(a) / 2 AS a, sum(b) / 2 AS b, sum(c) / 2 AS c
    FROM companions
    GROUP BY subject_id
)
SELECT
    subject_id, n_windows,
    if(t = 0 OR (a + b) / 2 = a * b / t, 1, (c - a * b / t) / ((a + b) / 2 - a * b / t)) AS adjusted_rand_index
FROM pairs
