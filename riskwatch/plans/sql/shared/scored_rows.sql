-- uses: reached_leaves
SELECT *
FROM numbered_rows
JOIN (
    SELECT row_id, version_id, 1 / (1 + exp(-sum(leaf_value))) AS score
    FROM reached_leaves
    GROUP BY row_id, version_id
) USING (row_id)
