-- uses: distinct_predictions AS to_score, serving_version AS scoring_versions, scored_rows
SELECT
    prediction_id,
    score AS replayed_probability,
    CASE WHEN score < 0.20 THEN 'APPROVED' WHEN score < 0.35 THEN 'NEEDS_MANUAL_REVIEW'
        ELSE 'HIGH_RISK_MANUAL_REVIEW' END AS replayed_decision,
    score - default_probability AS difference,
    coalesce(abs(difference) < 0.001, false) AS reproduced,
    decision IS DISTINCT FROM replayed_decision AS decision_changed
FROM scored_rows
