-- uses: score_application_requests
-- The prediction's id and the layout of its payload are free, so both are left out.
SELECT
    request_id,
    date_trunc('second', received_at) AS prediction_timestamp,
    applicant_name,
    model_version,
    decision,
    default_probability,
    default_probability_percent,
    approval_confidence,
    array_to_string(top_reasons, ' | ') AS top_reasons,
    array_to_string(risk_factors, ' | ') AS risk_factors,
    label_status,
    expected_label_date::VARCHAR AS expected_label_date,
    false AS label_is_mature_at_prediction,
    NULL::INT AS actual_target,
    NULL::INT AS actual_days_past_due,
    NULL::VARCHAR AS actual_label_arrival_date,
    loan_origination_date::VARCHAR AS loan_origination_date,
    to_score.* EXCLUDE (request_id, received_at, applicant_name, loan_origination_date)
FROM score_application_requests JOIN to_score USING (request_id, applicant_name)
