-- uses: loan_row_violations
WITH branches AS (
    SELECT
        branch_name,
        count(*) AS loan_rows,
        count(*) FILTER (list_contains(map_values(offends), true)) AS offending_rows,
        avg(matured::INT) AS mature_share
    FROM checked_loans
    GROUP BY branch_name
), leading_checks AS (
    SELECT branch_name, violation, count(*) AS offences
    FROM (SELECT branch_name, unnest(violations) AS violation FROM loan_row_violations)
    GROUP BY branch_name, violation
    QUALIFY row_number() OVER (PARTITION BY branch_name ORDER BY offences DESC, violation) = 1
)
SELECT
    b.branch_name,
    loan_rows,
    offending_rows,
    offending_rows / loan_rows AS offending_share,
    violation AS top_violation,
    coalesce(offences, 0) AS top_violation_rows,
    mature_share,
    if(mature_share BETWEEN 0.75 AND 0.90, 'PASS', 'WARN') AS mature_share_status
FROM branches AS b
LEFT JOIN leading_checks AS c ON b.branch_name IS NOT DISTINCT FROM c.branch_name
