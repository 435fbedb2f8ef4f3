-- uses: scoring_batch AS to_score, serving_version AS scoring_versions, scored_rows
-- The time of the run is left out.
SELECT
    loan_account_no,
    loan_origination_date,
    label_determination_date,
    label_is_mature,
    round(score, 4) AS default_probability,
    printf('%.2f%%', 100 * score) AS default_probability_percent,
    CASE WHEN score < 0.20 THEN 'APPROVED' WHEN score < 0.35 THEN 'NEEDS_MANUAL_REVIEW'
        ELSE 'HIGH_RISK_MANUAL_REVIEW' END AS decision,
    model_name || '_v' || version_no AS model_version,
    0.35::DOUBLE AS threshold,
    'PENDING, outcome observable after 90+ days' AS label_status,
    originated + 90 AS expected_label_date
FROM scored_rows JOIN scoring_versions USING (version_id)
