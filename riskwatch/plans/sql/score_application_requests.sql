-- uses: accept_applications AS to_score, serving_version AS scoring_versions, scored_rows
-- uses: application_risk_factors
SELECT
    request_id,
    applicant_name,
    CASE WHEN score < 0.20 THEN 'APPROVED' WHEN score < 0.35 THEN 'NEEDS_MANUAL_REVIEW'
        ELSE 'HIGH_RISK_MANUAL_REVIEW' END AS decision,
    round(score, 4) AS default_probability,
    printf('%.2f%%', 100 * score) AS default_probability_percent,
    round(1 - score, 4) AS approval_confidence,
    CASE
        WHEN score < 0.20 THEN ['Low predicted default probability',
            'Application is within acceptable risk range',
            'Proceed with normal document verification']
        WHEN score < 0.35 THEN ['Moderate predicted default probability',
            'Manual review recommended before approval', risk_factors[1]]
        ELSE ['High predicted default probability',
            'Manual review required before decision', risk_factors[1]]
    END AS top_reasons,
    risk_factors,
    model_name || '_v' || version_no AS model_version,
    'PENDING, outcome observable after 90+ days' AS label_status,
    coalesce(loan_origination_date, received_at::DATE) + 90 AS expected_label_date
FROM scored_rows
JOIN application_risk_factors USING (request_id)
JOIN scoring_versions USING (version_id)
