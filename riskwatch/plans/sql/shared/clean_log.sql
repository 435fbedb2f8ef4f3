-- The prediction log with missing numbers as null, plus its readable dates.
SELECT
    * REPLACE (
        if(isfinite(default_probability), default_probability, NULL) AS default_probability,
        if(isfinite(down_payment_amount), down_payment_amount, NULL) AS down_payment_amount,
        if(isfinite(interest_rate), interest_rate, NULL) AS interest_rate,
        if(isfinite(loan_asset_cost), loan_asset_cost, NULL) AS loan_asset_cost,
        if(isfinite(total_income), total_income, NULL) AS total_income,
        if(isfinite(loan_to_income_ratio), loan_to_income_ratio, NULL) AS loan_to_income_ratio
    ),
    CASE WHEN regexp_full_match(expected_label_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(expected_label_date AS DATE) END AS due_on,
    CASE WHEN regexp_full_match(actual_label_arrival_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(actual_label_arrival_date AS DATE) END AS labelled_on
FROM prediction_log
