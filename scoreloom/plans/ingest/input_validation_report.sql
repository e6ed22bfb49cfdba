WITH outcomes (check_name, ok) AS (
    SELECT 'risk_present', isfinite(risk_score) FROM loan_applications
    UNION ALL SELECT 'label_binary', loan_approved IN (0, 1) FROM loan_applications WHERE loan_approved IS NOT NULL
    UNION ALL SELECT 'both_classes', class IN (SELECT loan_approved FROM loan_applications) FROM range(2) t(class)
    UNION ALL SELECT 'date_valid', try_cast(application_date AS DATE)::VARCHAR = application_date
        AND length(application_date) = 10 FROM loan_applications WHERE application_date IS NOT NULL
    UNION ALL SELECT 'template_length', count(*) = (SELECT count(*) FROM loan_requests) FROM submission_template
    UNION ALL SELECT 'template_ids_known', loan_id IN (SELECT loan_id FROM loan_requests) FROM submission_template
    UNION ALL SELECT 'request_ids_listed', loan_id IN (SELECT loan_id FROM submission_template) FROM loan_requests
    UNION ALL SELECT 'sensor_shape', len(features) = 561 AND len([x FOR x IN features IF isfinite(x)]) = 561
        FROM sensor_windows
    UNION ALL SELECT 'sensor_label', activity BETWEEN 1 AND 6 FROM sensor_windows
)
SELECT check_name, count(*) AS n_checked, count(*) FILTER (ok IS NOT TRUE) AS n_failed, n_failed = 0 AS passed
FROM outcomes
GROUP BY check_name
