WITH cells AS (
    UNPIVOT (SELECT * FROM students WHERE uns IN (0, 1)) ON stg, scg, str, lpr, peg INTO NAME feature VALUE x
),
placed AS (
    SELECT feature, uns, coalesce(50 * (x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0), 0) AS i
    FROM cells
    WHERE isfinite(x)
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, least(49, floor(i))::INTEGER AS bin, uns, count(*) AS n_rows
FROM placed
GROUP BY ALL
