-- uses: checked_loans
SELECT
    loan_account_no,
    branch_name,
    list_sort([entry.key FOR entry IN map_entries(offends) IF entry.value]) AS violations
FROM checked_loans
WHERE len(violations) > 0
