-- uses: clean_log
SELECT DISTINCT
    outcome_id,
    prediction_id,
    default_probability,
    days_past_due,
    (days_past_due >= 90)::INT AS actual_target,
    (received_at::DATE - prediction_timestamp::DATE)::INT AS latency_days
FROM loan_outcomes JOIN clean_log USING (prediction_id)
WHERE days_past_due IS NOT NULL
    AND received_at BETWEEN prediction_timestamp AND prediction_timestamp + INTERVAL 120 DAY
