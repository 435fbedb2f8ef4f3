-- uses: feature_stability, evaluate_delayed_labels
WITH findings AS (
    SELECT
        coalesce(list(feature ORDER BY feature), []) AS drifted_features,
        coalesce((SELECT failed_metrics FROM evaluate_delayed_labels), []) AS failed_metrics
    FROM feature_stability
    WHERE alert
)
SELECT
    drifted_features,
    drifted_features <> [] AS drift_alert,
    failed_metrics,
    failed_metrics <> [] AS performance_alert,
    drift_alert OR performance_alert AS should_retrain
FROM findings
