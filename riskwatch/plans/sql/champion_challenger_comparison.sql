-- uses: filled_training_rows AS to_score, compared_versions AS scoring_versions, scored_rows
WITH ranked AS (
    SELECT
        model_role,
        version_no,
        score,
        target AS label,
        score >= 0.35 AND min(score) OVER (PARTITION BY row_id) < 0.35 AS alone,
        (rank() OVER (PARTITION BY model_role ORDER BY score)
            + count(*) OVER (PARTITION BY model_role ORDER BY score)) / 2 AS midrank
    FROM scored_rows JOIN scoring_versions USING (version_id)
), counts AS (
    SELECT
        model_role,
        version_no,
        (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
            / nullif(sum(label) * sum(1 - label), 0) AS auc_roc,
        count(*) FILTER (score < 0.35 AND label = 0) AS tn,
        count(*) FILTER (score >= 0.35 AND label = 0) AS fp,
        count(*) FILTER (score < 0.35 AND label = 1) AS fn,
        count(*) FILTER (score >= 0.35 AND label = 1) AS tp,
        count(*) FILTER (alone) AS flagged_only_here
    FROM ranked
    GROUP BY model_role, version_no
)
SELECT
    model_role,
    version_no,
    auc_roc,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    (tp + tn) / (tp + tn + fp + fn) AS accuracy,
    tn AS true_negative,
    fp AS false_positive,
    fn AS false_negative,
    tp AS true_positive,
    flagged_only_here,
    coalesce(auc_roc >= (SELECT auc_roc FROM counts WHERE model_role = 'serving') - 0.02, false)
        AS holds_up
FROM counts
