-- uses: feature_stability
SELECT feature, (SELECT count(*) FROM prediction_log) AS current_rows, psi, status, alert
FROM feature_stability
