-- uses: evaluated_predictions
WITH counts AS (
    SELECT
        model_version,
        count(*) FILTER (score < 0.35 AND label = 0) AS tn,
        count(*) FILTER (score >= 0.35 AND label = 0) AS fp,
        count(*) FILTER (score < 0.35 AND label = 1) AS fn,
        count(*) FILTER (score >= 0.35 AND label = 1) AS tp
    FROM evaluated_predictions
    GROUP BY model_version
)
SELECT
    model_version,
    tn AS true_negative,
    fp AS false_positive,
    fn AS false_negative,
    tp AS true_positive,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / (tp + tn + fp + fn) AS accuracy
FROM counts
