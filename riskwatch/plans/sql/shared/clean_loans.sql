-- The loan book with missing numbers as null, plus its ratio, readable dates and maturity.
SELECT *, loan_asset_cost / nullif(total_income, 0) AS loan_to_income_ratio
FROM (
    SELECT
        * REPLACE (
            if(isfinite(down_payment_amount), down_payment_amount, NULL) AS down_payment_amount,
            if(isfinite(interest_rate), interest_rate, NULL) AS interest_rate,
            if(isfinite(loan_asset_cost), loan_asset_cost, NULL) AS loan_asset_cost,
            if(isfinite(total_income), total_income, NULL) AS total_income
        ),
        CASE WHEN regexp_full_match(loan_origination_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(loan_origination_date AS DATE) END AS originated,
        CASE WHEN regexp_full_match(label_determination_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(label_determination_date AS DATE) END AS determined,
        coalesce(lower(label_is_mature) = 'true', false) AS matured,
        coalesce(lower(label_is_mature) = 'false', false) AS pending
    FROM loans
)
