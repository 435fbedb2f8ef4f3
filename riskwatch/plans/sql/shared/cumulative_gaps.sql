-- uses: cohort_numbers
-- At each distinct value: the gap between the cumulative shares, and the step to the next value.
SELECT
    feature,
    count(*) FILTER (cohort = 'reference') AS r,
    count(*) FILTER (cohort = 'current') AS c,
    abs(
        sum(r) OVER rising / nullif(sum(r) OVER whole, 0)
        - sum(c) OVER rising / nullif(sum(c) OVER whole, 0)
    ) AS gap,
    lead(value, 1, value) OVER rising - value AS width
FROM cohort_numbers
GROUP BY feature, value
WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY value)
