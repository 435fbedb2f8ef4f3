SELECT DISTINCT ON (prediction_id)
    prediction_id,
    outcome_id,
    received_at,
    days_past_due,
    (days_past_due >= 90)::INT AS actual_target,
    min(received_at) OVER (PARTITION BY prediction_id) AS first_received_at
FROM loan_outcomes
WHERE prediction_id IS NOT NULL AND days_past_due IS NOT NULL
ORDER BY prediction_id, received_at DESC, outcome_id DESC
