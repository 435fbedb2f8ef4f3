-- uses: clean_log
WITH predictions AS (
    SELECT DISTINCT
        prediction_id,
        if(json_valid(input_payload_json), input_payload_json, 'null') AS payload,
        to_json(clean_log) AS logged
    FROM clean_log
), inputs AS (
    SELECT *, unnest([
        'bureau_score', 'down_payment_amount', 'res_years_at_current_city',
        'res_years_at_current_address', 'interest_rate', 'loan_asset_cost', 'age',
        'number_of_installments', 'total_income', 'years_in_occupation', 'number_of_dependents',
        'gender', 'channel', 'marital_status', 'manufacturer', 'occupation_type',
        'res_resident_status', 'has_existing_loan'
    ]) AS field
    FROM predictions
), compared AS (
    SELECT
        prediction_id,
        json_type(payload) = 'OBJECT' AS readable,
        field,
        coalesce(json_extract(payload, '$.' || field)::VARCHAR, 'null') AS sent,
        json_extract(logged, '$.' || field)::VARCHAR AS stored,
        coalesce(try_cast(sent AS DOUBLE) = try_cast(stored AS DOUBLE), sent = stored) AS agrees
    FROM inputs
)
SELECT
    prediction_id,
    if(readable, 'MISMATCH', 'UNREADABLE') AS fault,
    if(readable, list(field ORDER BY field), []) AS fields
FROM compared
WHERE NOT readable OR NOT agrees
GROUP BY prediction_id, readable
