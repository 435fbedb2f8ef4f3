-- uses: feature_stability
-- The time of the run is left out.
SELECT
    (SELECT count(*) FROM clean_loans WHERE matured) AS reference_rows_matured_training,
    count(*) AS current_logged_predictions,
    round(avg(default_probability), 4) AS average_default_probability,
    round(max(default_probability), 4) AS max_default_probability,
    round(avg(if(label_status ILIKE '%pending%', 1, 0)), 4) AS pending_label_share,
    round(avg((actual_target IS NULL)::INT), 4) AS actual_target_blank_share,
    (SELECT count(*) FROM feature_stability WHERE alert AND is_numeric)
        AS numeric_drift_alert_count,
    (SELECT count(*) FROM feature_stability WHERE alert AND NOT is_numeric)
        AS categorical_drift_alert_count,
    if(
        count(*) < 30,
        'Current prediction log has too few rows for reliable drift detection.',
        'Current prediction log has enough rows for basic drift checks.'
    ) AS monitoring_note
FROM clean_log
