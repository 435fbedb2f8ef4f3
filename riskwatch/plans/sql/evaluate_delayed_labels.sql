-- uses: evaluated_predictions
WITH counts AS (
    SELECT
        count(*) AS n,
        avg(label) AS rate,
        (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS auc,
        count(*) FILTER (score < 0.35 AND label = 0) AS tn,
        count(*) FILTER (score >= 0.35 AND label = 0) AS fp,
        count(*) FILTER (score < 0.35 AND label = 1) AS fn,
        count(*) FILTER (score >= 0.35 AND label = 1) AS tp
    FROM (SELECT *, (rank() OVER (ORDER BY score)
        + count(*) OVER (ORDER BY score)) / 2 AS midrank FROM evaluated_predictions)
)
SELECT
    DATE '2026-10-15' AS evaluation_date,
    n AS matured_rows_evaluated,
    round(rate, 4) AS actual_default_rate,
    round(auc, 4) AS auc_roc,
    round(tp / greatest(tp + fp, 1), 4) AS precision,
    round(tp / greatest(tp + fn, 1), 4) AS recall,
    round(2 * tp / greatest(2 * tp + fp + fn, 1), 4) AS f1,
    round((tp + tn) / n, 4) AS accuracy,
    tn AS true_negative,
    fp AS false_positive,
    fn AS false_negative,
    tp AS true_positive,
    if(auc_roc < 0.65, ['auc_roc'], []) || if(f1 < 0.45, ['f1'], [])
        || if(recall < 0.5, ['recall'], []) AS failed_metrics,
    if(failed_metrics = [], 'NO RETRAINING REQUIRED YET', 'RETRAINING RECOMMENDED') AS decision,
    n < 30 AS preliminary
FROM counts
WHERE n > 0
