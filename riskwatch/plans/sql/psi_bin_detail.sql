-- uses: reference_bins
WITH counts AS (
    SELECT
        b.* EXCLUDE (is_last),
        count(*) FILTER (cohort = 'reference') AS reference_count,
        count(*) FILTER (cohort = 'current') AS current_count
    FROM reference_bins AS b
    LEFT JOIN cohort_numbers AS n ON b.feature = n.feature
        AND value >= lower_edge AND (value < upper_edge OR (is_last AND value = upper_edge))
    GROUP BY ALL
)
SELECT
    *,
    reference_count / greatest(sum(reference_count) OVER bins, 1) AS reference_share,
    current_count / greatest(sum(current_count) OVER bins, 1) AS current_share,
    (if(current_share = 0, 0.0001, current_share)
            - if(reference_share = 0, 0.0001, reference_share))
        * ln(if(current_share = 0, 0.0001, current_share)
            / if(reference_share = 0, 0.0001, reference_share)) AS contribution
FROM counts
WINDOW bins AS (PARTITION BY feature)
