-- uses: cohort_categories
SELECT
    feature,
    category,
    count(*) FILTER (cohort = 'reference') AS reference_count,
    count(*) FILTER (cohort = 'current') AS current_count,
    reference_count / nullif(sum(reference_count) OVER (PARTITION BY feature), 0)
        AS reference_share,
    current_count / nullif(sum(current_count) OVER (PARTITION BY feature), 0) AS current_share
FROM cohort_categories
GROUP BY feature, category
