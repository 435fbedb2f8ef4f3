-- uses: merge_outcomes_into_log
SELECT DISTINCT
    prediction_id, prediction_timestamp, model_version, risk_factors,
    default_probability AS score, m.actual_target AS label
FROM clean_log JOIN merge_outcomes_into_log AS m USING (prediction_id)
WHERE label_is_mature_at_evaluation AND label IN (0, 1) AND score IS NOT NULL
