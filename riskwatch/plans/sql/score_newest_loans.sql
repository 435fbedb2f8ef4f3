-- uses: filled_newest_loans AS to_score, serving_version AS scoring_versions, scored_rows
SELECT
    loan_account_no,
    originated AS loan_origination_date,
    round(score, 4) AS default_probability,
    CASE WHEN score < 0.20 THEN 'APPROVED' WHEN score < 0.35 THEN 'NEEDS_MANUAL_REVIEW'
        ELSE 'HIGH_RISK_MANUAL_REVIEW' END AS decision,
    originated + 90 AS expected_label_date
FROM scored_rows
