WITH filed AS (
    SELECT branch_id, loan_id, try_cast(application_date AS DATE) AS calendar_date
    FROM loan_applications
    WHERE branch_id IS NOT NULL AND calendar_date::VARCHAR = application_date AND length(application_date) = 10
),
days AS (
    SELECT
        branch_id,
        unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM filed
    GROUP BY branch_id
)
SELECT branch_id, calendar_date, count(loan_id) AS n_applications
FROM days LEFT JOIN filed USING (branch_id, calendar_date)
GROUP BY ALL
