-- uses: cohort_numbers, cohort_categories
WITH observations AS (
    SELECT *, count(*) OVER (PARTITION BY cohort, feature, number, text) AS frequency
    FROM (
        SELECT cohort, feature, value AS number FROM cohort_numbers
        UNION ALL BY NAME
        SELECT cohort, feature, value AS text FROM cohort_categories WHERE value IS NOT NULL
    )
), wanted AS (
    SELECT unnest(['reference', 'current']) AS cohort, feature
    FROM (FROM numeric_features UNION ALL FROM categorical_features)
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM cohort_rows GROUP BY cohort
)
SELECT
    cohort,
    feature,
    count(frequency) AS value_count,
    coalesce(max(cohort_size), 0) - count(frequency) AS missing_count,
    count(DISTINCT number) + count(DISTINCT text) AS distinct_count,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS minimum,
    quantile_cont(number, 0.25) AS p25,
    quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75,
    max(number) AS maximum,
    first(number ORDER BY frequency DESC, number) AS top_number,
    first(text ORDER BY frequency DESC, text) AS top_category,
    max(frequency) AS top_count
FROM wanted LEFT JOIN sizes USING (cohort) LEFT JOIN observations USING (cohort, feature)
GROUP BY cohort, feature
