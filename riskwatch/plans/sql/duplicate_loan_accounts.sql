SELECT
    loan_account_no,
    count(*) AS row_count,
    count(DISTINCT loans) AS distinct_rows,
    count(DISTINCT target) > 1 AS conflicting_target
FROM loans
WHERE loan_account_no IS NOT NULL
GROUP BY loan_account_no
HAVING count(*) > 1
