-- uses: filled_pending_loans AS to_score, serving_version AS scoring_versions, scored_rows
SELECT
    branch_name,
    row_number() OVER (PARTITION BY branch_name ORDER BY score DESC, loan_account_no NULLS LAST)
        AS queue_position,
    loan_account_no,
    round(score, 4) AS default_probability,
    CASE WHEN score < 0.20 THEN 'APPROVED' WHEN score < 0.35 THEN 'NEEDS_MANUAL_REVIEW'
        ELSE 'HIGH_RISK_MANUAL_REVIEW' END AS decision
FROM scored_rows
WHERE score >= 0.20
