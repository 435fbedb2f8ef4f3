-- uses: category_shares
WITH expectations AS (
    SELECT *, nullif(reference_share * (SELECT count(*) FROM prediction_log), 0) AS expected
    FROM category_shares
)
SELECT
    feature,
    sum((current_count - expected) ** 2 / expected) AS chi_square,
    nullif(count(expected), 0) - 1 AS degrees_of_freedom,
    coalesce(sum(current_count) FILTER (reference_count = 0), 0)::BIGINT AS unseen_rows
FROM categorical_features LEFT JOIN expectations USING (feature)
GROUP BY feature
