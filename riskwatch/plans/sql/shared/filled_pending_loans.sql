-- uses: clean_loans
SELECT * REPLACE (
    coalesce(loan_to_income_ratio, median(loan_to_income_ratio) OVER ()) AS loan_to_income_ratio
)
FROM clean_loans
WHERE pending
