-- uses: grown_log AS prediction_log, stream_drift_monitor, stream_label_join
SELECT 'drift' AS monitor, feature AS item, current_rows AS row_count, psi AS figure, status
FROM stream_drift_monitor
UNION ALL
SELECT 'decisions', decision, count(*), count(*) / sum(count(*)) OVER (), NULL
FROM prediction_log GROUP BY decision
UNION ALL
SELECT 'labels', 'paired', count(*), avg(actual_target), NULL FROM stream_label_join
