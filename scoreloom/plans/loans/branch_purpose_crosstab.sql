SELECT
    ['cell', 'branch_total', 'purpose_total', 'grand_total'][1 + grouping(branch_id, loan_purpose)] AS kind,
    branch_id, loan_purpose, count(*) AS n_rows
FROM loan_applications
WHERE branch_id IS NOT NULL AND loan_purpose IS NOT NULL
GROUP BY CUBE (branch_id, loan_purpose)
