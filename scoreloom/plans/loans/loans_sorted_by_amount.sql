SELECT *, row_number() OVER (ORDER BY loan_amount NULLS LAST, loan_id) AS sort_position
FROM (SELECT loan_id, if(isfinite(loan_amount), loan_amount, NULL) AS loan_amount FROM loan_applications)
