-- uses: evaluated_predictions
WITH ranked AS (
    SELECT
        *,
        date_trunc('month', prediction_timestamp)::DATE AS month,
        (rank() OVER (PARTITION BY model_version, month ORDER BY score)
            + count(*) OVER (PARTITION BY model_version, month ORDER BY score)) / 2 AS midrank
    FROM evaluated_predictions
), counts AS (
    SELECT
        model_version,
        month,
        count(*) AS row_count,
        avg(label) AS rate,
        (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS auc,
        count(*) FILTER (score < 0.35 AND label = 0) AS tn,
        count(*) FILTER (score >= 0.35 AND label = 0) AS fp,
        count(*) FILTER (score < 0.35 AND label = 1) AS fn,
        count(*) FILTER (score >= 0.35 AND label = 1) AS tp
    FROM ranked
    GROUP BY model_version, month
)
SELECT
    model_version,
    month AS prediction_month,
    row_count,
    round(rate, 4) AS default_rate,
    round(auc, 4) AS auc_roc,
    round(tp / greatest(tp + fp, 1), 4) AS precision,
    round(tp / greatest(tp + fn, 1), 4) AS recall,
    round(2 * tp / greatest(2 * tp + fp + fn, 1), 4) AS f1,
    coalesce(auc_roc < 0.65, false) OR f1 < 0.45 OR recall < 0.5 AS retraining_recommended,
    row_count < 30 AS preliminary
FROM counts
