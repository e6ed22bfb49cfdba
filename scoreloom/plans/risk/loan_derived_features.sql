WITH loans AS (
    SELECT 'train' AS dataset, * FROM loan_applications
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM loan_requests
),
derived AS (
    SELECT
        dataset, loan_id,
        CASE WHEN try_cast(application_date AS DATE)::VARCHAR = application_date AND length(application_date) = 10
            THEN try_cast(application_date AS DATE) END AS filed,
        credit_score ** 2 AS credit_score_squared,
        credit_score ** 3 AS credit_score_cubed,
        monthly_income ** 2 AS monthly_income_squared,
        annual_income ** 2 AS annual_income_squared,
        credit_score * monthly_income AS credit_x_income,
        credit_score * total_debt_to_income_ratio AS credit_x_debt_ratio,
        interest_rate * loan_amount AS interest_x_loan,
        loan_amount / if(isfinite(annual_income), annual_income + 1, NULL) AS loan_to_annual_income,
        monthly_loan_payment / if(isfinite(monthly_income), monthly_income + 1, NULL) AS payment_to_income
    FROM loans
)
SELECT
    dataset, loan_id, year(filed)::INTEGER AS app_year, month(filed)::INTEGER AS app_month,
    week(filed)::INTEGER AS app_week, day(filed)::INTEGER AS app_day, isodow(filed)::INTEGER - 1 AS app_weekday,
    if(isfinite(COLUMNS(* EXCLUDE (dataset, loan_id, filed))), COLUMNS(* EXCLUDE (dataset, loan_id, filed)), NULL)
FROM derived
