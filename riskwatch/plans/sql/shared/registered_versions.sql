-- Each registered version with its run's current AUC and the metrics saved with it.
WITH current_auc AS (
    SELECT run_id, arg_max(metric_value, (logged_at, metric_value)) AS auc_roc
    FROM run_metrics
    WHERE metric = 'auc_roc' AND isfinite(metric_value)
    GROUP BY run_id
)
SELECT
    *,
    version_no = max(version_no) OVER (PARTITION BY model_name) AS is_latest,
    [
        m FOR m IN ['auc_roc', 'precision', 'recall', 'f1', 'accuracy']
        IF coalesce(json_type(saved, '$.' || m), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ] AS missing_metrics,
    try_cast(json_extract(saved, '$.auc_roc')::VARCHAR AS DOUBLE) AS saved_auc
FROM (SELECT *, if(json_valid(metrics_json), metrics_json, NULL) AS saved FROM model_versions)
LEFT JOIN current_auc USING (run_id)
