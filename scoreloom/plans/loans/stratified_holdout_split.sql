WITH classes AS (
    SELECT loan_approved, count(*) AS size, sum(count(*)) OVER () AS n, (sum(count(*)) OVER () + 4) // 5 AS wanted
    FROM loan_applications
    WHERE loan_approved IN (0, 1)
    GROUP BY loan_approved
),
quotas AS (
    SELECT
        loan_approved,
        wanted * size // n + (
            row_number() OVER (ORDER BY wanted * size % n DESC, loan_approved)
            <= wanted - sum(wanted * size // n) OVER ()
        )::INTEGER AS quota
    FROM classes
)
SELECT
    loan_id, loan_approved,
    if(row_number() OVER (PARTITION BY loan_approved ORDER BY md5('42:' || loan_id)) <= quota, 'valid', 'train')
        AS split_name
FROM loan_applications JOIN quotas USING (loan_approved)
