-- uses: clean_loans
SELECT * REPLACE (
    coalesce(loan_to_income_ratio, median(loan_to_income_ratio) OVER ()) AS loan_to_income_ratio
)
FROM (FROM clean_loans ORDER BY originated DESC NULLS LAST, loan_account_no NULLS LAST LIMIT 100)
