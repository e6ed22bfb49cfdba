WITH described AS (
    SELECT column_name, ordinal_position AS column_no, if(data_type = 'VARCHAR', 'categorical', 'numeric') AS kind
    FROM information_schema.columns
    WHERE table_name = 'health_survey'
),
cells AS (
    SELECT
        described.*,
        CASE
            WHEN kind = 'categorical' THEN text
            WHEN try_cast(text AS DOUBLE) = 0 THEN '0'
            WHEN isfinite(try_cast(text AS DOUBLE)) THEN text
        END AS value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM health_survey) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    JOIN described USING (column_name)
)
SELECT
    column_name, column_no, kind,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    n_missing / n_rows AS missing_share,
    count(DISTINCT value) AS n_distinct
FROM cells
GROUP BY column_name, column_no, kind
