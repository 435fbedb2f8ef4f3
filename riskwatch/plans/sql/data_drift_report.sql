-- uses: cumulative_gaps, psi_bin_detail, category_shares
WITH areas AS (
    SELECT feature, sum(gap * width) AS area FROM cumulative_gaps GROUP BY feature
), spreads AS (
    SELECT feature, nullif(stddev_samp(value), 0) AS spread
    FROM cohort_numbers WHERE cohort = 'reference' GROUP BY feature
), shares (feature, r, c) AS (
    SELECT feature, reference_share, current_share FROM psi_bin_detail
    UNION ALL
    SELECT feature, reference_share, current_share FROM category_shares
), divergences AS (
    SELECT feature, sqrt(greatest(0, sum(
        if(r > 0, r * log2(2 * r / (r + c)), 0) + if(c > 0, c * log2(2 * c / (r + c)), 0)
    ) / 2)) AS jensen_shannon
    FROM shares
    GROUP BY feature
    HAVING sum(r) > 0 AND sum(c) > 0
)
SELECT
    feature,
    area / spread AS wasserstein,
    jensen_shannon,
    coalesce(wasserstein >= 0.1 OR jensen_shannon >= 0.1, false) AS drifted,
    avg(drifted::INT) OVER () AS drifted_share,
    drifted_share >= 0.5 AS dataset_drift
FROM (FROM numeric_features UNION ALL FROM categorical_features)
LEFT JOIN areas USING (feature)
LEFT JOIN spreads USING (feature)
LEFT JOIN divergences USING (feature)
