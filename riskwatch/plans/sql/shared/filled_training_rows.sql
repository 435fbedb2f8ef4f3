-- uses: labelled_loans
SELECT * REPLACE (
    coalesce(
        loan_to_income_ratio, (SELECT median(loan_to_income_ratio) FROM clean_loans WHERE matured)
    ) AS loan_to_income_ratio
)
FROM labelled_loans
