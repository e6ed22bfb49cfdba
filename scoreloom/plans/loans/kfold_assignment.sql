SELECT loan_id, (ntile(5) OVER (ORDER BY md5('42:' || loan_id)) - 1)::INTEGER AS fold
FROM loan_applications
