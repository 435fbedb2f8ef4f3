-- uses: filled_training_rows AS to_score, serving_version AS scoring_versions, scored_rows
WITH ranked AS (
    SELECT
        branch_name,
        score,
        target AS label,
        (rank() OVER (PARTITION BY branch_name ORDER BY score)
            + count(*) OVER (PARTITION BY branch_name ORDER BY score)) / 2 AS midrank
    FROM scored_rows
)
SELECT
    branch_name,
    count(*) AS loan_count,
    sum(label)::BIGINT AS actual_defaults,
    sum(score) AS expected_defaults,
    actual_defaults / expected_defaults AS actual_to_expected,
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc_roc,
    coalesce(loan_count >= 30 AND auc_roc < 0.65, false) AS weak
FROM ranked
GROUP BY branch_name
