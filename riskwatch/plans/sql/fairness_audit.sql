-- uses: filled_training_rows AS to_score, serving_version AS scoring_versions, scored_rows
WITH ranked AS (
    SELECT
        attribute,
        coalesce(value, 'MISSING') AS group_value,
        score,
        target AS label,
        (rank() OVER (PARTITION BY attribute, group_value ORDER BY score)
            + count(*) OVER (PARTITION BY attribute, group_value ORDER BY score)) / 2 AS midrank
    FROM scored_rows
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (gender, occupation_type, res_province))
)
SELECT
    attribute,
    group_value,
    count(*) AS loan_count,
    avg(label) AS default_rate,
    avg((score < 0.20)::INT) AS approval_rate,
    approval_rate / (SELECT nullif(avg((score < 0.20)::INT), 0) FROM ranked) AS approval_ratio,
    avg((score >= 0.35)::INT) FILTER (label = 1) AS true_positive_rate,
    avg((score >= 0.35)::INT) FILTER (label = 0) AS false_positive_rate,
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc_roc
FROM ranked
GROUP BY attribute, group_value
