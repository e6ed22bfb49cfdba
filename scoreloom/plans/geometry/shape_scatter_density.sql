WITH placed AS (
    SELECT
        shape, class_label,
        coalesce(50 * (x1 - min(x1) OVER w) / nullif(max(x1) OVER w - min(x1) OVER w, 0), 0) AS i,
        coalesce(50 * (x2 - min(x2) OVER w) / nullif(max(x2) OVER w - min(x2) OVER w, 0), 0) AS j
    FROM shape_points
    WHERE isfinite(x1) AND isfinite(x2)
    WINDOW w AS (PARTITION BY shape)
)
SELECT
    shape, least(49, floor(i))::INTEGER AS bin_x1, least(49, floor(j))::INTEGER AS bin_x2,
    coalesce(class_label, -1) AS class_label, count(*) AS n_points
FROM placed
GROUP BY ALL
