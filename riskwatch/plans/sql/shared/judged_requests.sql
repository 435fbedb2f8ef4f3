-- uses: request_fields
WITH cleaned AS (
    SELECT
        request_id,
        received_at,
        coalesce(nullif(max(text) FILTER (field = 'applicant_name'), ''), 'Unknown Applicant')
            AS applicant_name,
        max(day) FILTER (field = 'loan_origination_date') AS loan_origination_date,
        map(list(field), list(if(valid, number, NULL))) AS numbers,
        map(list(field), list(member)) AS members,
        is_object,
        list(field ORDER BY field) FILTER (NOT valid) AS invalid
    FROM request_fields
    GROUP BY request_id, received_at, is_object
)
SELECT
    * EXCLUDE (numbers, members, is_object, invalid),
    numbers['bureau_score']::INT AS bureau_score,
    numbers['down_payment_amount'] AS down_payment_amount,
    numbers['res_years_at_current_city']::INT AS res_years_at_current_city,
    numbers['res_years_at_current_address']::INT AS res_years_at_current_address,
    numbers['interest_rate'] AS interest_rate,
    numbers['loan_asset_cost'] AS loan_asset_cost,
    numbers['age']::INT AS age,
    numbers['number_of_installments']::INT AS number_of_installments,
    numbers['total_income'] AS total_income,
    numbers['years_in_occupation']::INT AS years_in_occupation,
    numbers['number_of_dependents']::INT AS number_of_dependents,
    loan_asset_cost / total_income AS loan_to_income_ratio,
    members['gender'] AS gender,
    members['channel'] AS channel,
    members['marital_status'] AS marital_status,
    members['manufacturer'] AS manufacturer,
    members['occupation_type'] AS occupation_type,
    members['res_resident_status'] AS res_resident_status,
    members['has_existing_loan'] AS has_existing_loan,
    CASE
        WHEN NOT is_object THEN ['body']
        WHEN invalid IS NOT NULL THEN invalid
        WHEN res_years_at_current_address > res_years_at_current_city THEN ['address_years']
        WHEN years_in_occupation > age - 18 THEN ['occupation_years']
        WHEN down_payment_amount >= loan_asset_cost THEN ['down_payment_covers_cost']
        WHEN down_payment_amount / loan_asset_cost < 0.05 THEN ['down_payment_low']
        WHEN down_payment_amount / loan_asset_cost > 0.60 THEN ['down_payment_high']
        WHEN loan_origination_date > received_at::DATE THEN ['future_date']
        ELSE []
    END AS errors
FROM cleaned
