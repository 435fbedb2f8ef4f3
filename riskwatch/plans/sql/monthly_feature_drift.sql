-- uses: reference_bins, cohort_categories
WITH placed AS (
    SELECT cohort, month, n.feature, bin_no::VARCHAR AS cell
    FROM cohort_numbers AS n
    LEFT JOIN reference_bins AS b ON b.feature = n.feature
        AND value >= lower_edge AND (value < upper_edge OR (is_last AND value = upper_edge))
    UNION ALL
    SELECT cohort, month, feature, category FROM cohort_categories
), shares AS (
    SELECT cohort, month, feature, cell,
        count(*) / sum(count(*)) OVER (PARTITION BY cohort, month, feature) AS share
    FROM placed
    WHERE cell IS NOT NULL
    GROUP BY cohort, month, feature, cell
), expected AS (
    SELECT m.month, feature, cell, share
    FROM (SELECT DISTINCT month, feature FROM placed WHERE cohort = 'current') AS m
    JOIN (FROM shares WHERE cohort = 'reference') USING (feature)
), paired AS (
    SELECT month, feature, coalesce(r.share, 0) AS reference_share,
        coalesce(c.share, 0) AS current_share
    FROM expected AS r
    FULL JOIN (FROM shares WHERE cohort = 'current') AS c USING (month, feature, cell)
), indexes AS (
    SELECT
        month,
        feature,
        sum((if(current_share = 0, 0.0001, current_share)
                - if(reference_share = 0, 0.0001, reference_share))
            * ln(if(current_share = 0, 0.0001, current_share)
                / if(reference_share = 0, 0.0001, reference_share))) AS psi
    FROM paired
    GROUP BY month, feature
    HAVING sum(reference_share) > 0
), months AS (
    SELECT month, count(*) AS current_rows, unnest((
        SELECT list(feature) FROM (FROM numeric_features UNION ALL FROM categorical_features)
    )) AS feature
    FROM cohort_rows
    WHERE cohort = 'current'
    GROUP BY month
)
SELECT
    month AS prediction_month,
    feature,
    current_rows,
    psi,
    CASE
        WHEN psi IS NULL THEN 'INSUFFICIENT_DATA'
        WHEN current_rows < 30 THEN 'TOO_FEW_ROWS_FOR_RELIABLE_DRIFT'
        WHEN psi < 0.10 THEN 'STABLE'
        WHEN psi < 0.25 THEN 'MODERATE_SHIFT'
        ELSE 'SIGNIFICANT_SHIFT'
    END AS status
FROM months LEFT JOIN indexes USING (month, feature)
