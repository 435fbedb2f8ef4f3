-- uses: cohort_numbers
WITH sorted AS (
    SELECT feature, list(value ORDER BY value) AS v
    FROM cohort_numbers
    WHERE cohort = 'reference'
    GROUP BY feature
), deciles AS (
    SELECT feature, list_sort(list_distinct([
        v[p // 10 + 1] + (v[(p + 9) // 10 + 1] - v[p // 10 + 1]) * (p % 10) / 10
        FOR p IN [(len(v) - 1) * tenth FOR tenth IN range(11)]
    ])) AS edges
    FROM sorted
)
SELECT feature, bin_no::INT AS bin_no, edges[bin_no] AS lower_edge, edges[bin_no + 1] AS upper_edge,
    bin_no = len(edges) - 1 AS is_last
FROM (SELECT *, unnest(range(1, len(edges))) AS bin_no FROM deciles WHERE len(edges) >= 3)
