-- uses: cumulative_gaps
SELECT
    feature,
    coalesce(sum(r), 0)::BIGINT AS reference_count,
    coalesce(sum(c), 0)::BIGINT AS current_count,
    max(gap) AS ks_statistic
FROM numeric_features LEFT JOIN cumulative_gaps USING (feature)
GROUP BY feature
