-- uses: filled_training_rows AS to_score, serving_version AS scoring_versions, reached_leaves
WITH stages AS (
    SELECT
        row_id,
        max(tree_no) AS rounds,
        1 / (1 + exp(-sum(sum(leaf_value)) OVER (PARTITION BY row_id ORDER BY rounds))) AS score
    FROM reached_leaves
    GROUP BY row_id, (tree_no - 1) // 25
), ranked AS (
    SELECT
        rounds,
        score,
        target AS label,
        (rank() OVER (PARTITION BY rounds ORDER BY score)
            + count(*) OVER (PARTITION BY rounds ORDER BY score)) / 2 AS midrank
    FROM stages JOIN numbered_rows USING (row_id)
)
SELECT
    rounds,
    count(*) AS row_count,
    (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
        / nullif(sum(label) * sum(1 - label), 0) AS auc_roc,
    avg(-ln(if(label = 1, score, 1 - score))) AS log_loss
FROM ranked
GROUP BY rounds
