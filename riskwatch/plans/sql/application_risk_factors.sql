-- uses: accept_applications
WITH found AS (
    SELECT request_id, [factor FOR factor IN [
        CASE WHEN bureau_score = -1 THEN 'No bureau history'
            WHEN bureau_score < 600 THEN 'Low bureau score' END,
        if(total_income < 12000, 'Low declared monthly income', NULL),
        if(number_of_dependents >= 4, 'High number of dependents', NULL),
        if(has_existing_loan = 'Yes', 'Has existing loan obligation', NULL),
        if(loan_to_income_ratio > 6, 'High loan-to-income ratio', NULL),
        if(res_resident_status = 'Rented', 'Rented residence', NULL),
        if(age < 22, 'Young borrower profile', NULL),
        if(down_payment_amount / loan_asset_cost < 0.12, 'Low down payment ratio', NULL)
    ] IF factor IS NOT NULL] AS factors
    FROM accept_applications
)
SELECT
    request_id,
    if(factors = [], ['No major rule-based risk factor detected'], factors) AS risk_factors
FROM found
