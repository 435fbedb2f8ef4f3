-- uses: psi_bin_detail
WITH levels AS (
    SELECT feature, cohort, avg(value) AS mean, median(value) AS p50,
        quantile_cont(value, 0.95) AS p95
    FROM cohort_numbers
    GROUP BY ALL
), indexes AS (
    SELECT feature, sum(contribution) AS psi, (SELECT count(*) FROM prediction_log) AS current_rows
    FROM psi_bin_detail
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
    round(r.mean, 4) AS reference_mean,
    round(c.mean, 4) AS current_mean,
    round(c.mean - r.mean, 4) AS mean_difference,
    round(r.p50, 4) AS reference_p50,
    round(c.p50, 4) AS current_p50,
    round(r.p95, 4) AS reference_p95,
    round(c.p95, 4) AS current_p95,
    round(psi, 4) AS psi
FROM numeric_features
LEFT JOIN (FROM levels WHERE cohort = 'reference') AS r USING (feature)
LEFT JOIN (FROM levels WHERE cohort = 'current') AS c USING (feature)
LEFT JOIN indexes USING (feature)
