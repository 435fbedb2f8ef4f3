-- uses: category_shares
WITH shifts AS (
    SELECT
        feature,
        first(category ORDER BY reference_count DESC, category) FILTER (reference_count > 0)
            AS reference_top_category,
        first(category ORDER BY current_count DESC, category) FILTER (current_count > 0)
            AS current_top_category,
        string_agg(category, ', ' ORDER BY category) FILTER (reference_count = 0) AS unseen,
        sum((if(current_share = 0, 0.0001, current_share)
                - if(reference_share = 0, 0.0001, reference_share))
            * ln(if(current_share = 0, 0.0001, current_share)
                / if(reference_share = 0, 0.0001, reference_share))) AS psi,
        sum(current_count) AS current_rows
    FROM category_shares
    GROUP BY feature
)
SELECT
    feature,
    CASE
        WHEN psi IS NULL THEN 'INSUFFICIENT_DATA'
        WHEN current_rows < 30 THEN 'TOO_FEW_ROWS_FOR_RELIABLE_DRIFT'
        WHEN psi < 0.10 THEN 'STABLE'
        WHEN psi < 0.25 THEN 'MODERATE_SHIFT'
        ELSE 'SIGNIFICANT_SHIFT'
    END AS status,
    reference_top_category,
    current_top_category,
    coalesce(unseen, '') AS unseen_categories_in_current,
    round(psi, 4) AS psi
FROM categorical_features LEFT JOIN shifts USING (feature)
