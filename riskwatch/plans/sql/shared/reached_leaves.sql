-- uses: numbered_rows
-- Walks each row down each tree of the versions that the using statement names scoring_versions.
WITH RECURSIVE tree_nodes AS MATERIALIZED (
    SELECT version_id, tree_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node,
        unnest(nodes, recursive := true)
    FROM model_trees SEMI JOIN scoring_versions USING (version_id)
), inputs AS MATERIALIZED (
    SELECT row_id, feature, number
    FROM (
        UNPIVOT numbered_rows ON
            bureau_score, down_payment_amount, res_years_at_current_city,
            res_years_at_current_address, interest_rate, loan_asset_cost, age,
            number_of_installments, total_income, years_in_occupation, number_of_dependents,
            loan_to_income_ratio
        INTO NAME feature VALUE number
    )
    UNION ALL BY NAME
    SELECT row_id, feature, text
    FROM (
        UNPIVOT numbered_rows ON
            gender, channel, marital_status, manufacturer, occupation_type, res_resident_status,
            has_existing_loan
        INTO NAME feature VALUE text
    )
), walk (row_id, tree_id, node) AS (
    SELECT row_id, unnest((SELECT list(DISTINCT tree_id) FROM tree_nodes)), 0 FROM numbered_rows
    UNION ALL
    SELECT row_id, tree_id, CASE coalesce(number < threshold, text = category)
        WHEN true THEN yes_node WHEN false THEN no_node ELSE missing_node
    END
    FROM walk JOIN tree_nodes USING (tree_id, node) LEFT JOIN inputs USING (row_id, feature)
    WHERE feature IS NOT NULL
)
SELECT row_id, version_id, tree_no, leaf_value
FROM walk JOIN tree_nodes USING (tree_id, node)
WHERE feature IS NULL
