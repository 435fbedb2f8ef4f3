-- uses: file_lines
WITH readings AS (
    SELECT
        file_id,
        line_no,
        [nullif(f, '') FOR f IN fields] AS texts,
        [
            if(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?'), try_cast(f AS DOUBLE), NULL)
            FOR f IN fields
        ] AS doubles,
        [
            if(regexp_full_match(f, '-?[0-9]+(\.0+)?'), try_cast(f AS INT), NULL) FOR f IN fields
        ] AS ints,
        [if(try_cast(f AS DATE)::VARCHAR = f AND len(f) = 10, f::DATE, NULL) FOR f IN fields]
            AS dates,
        [MAP {'true': true, 'false': false}[lower(f)] FOR f IN fields] AS flags
    FROM file_lines
    WHERE line_no > 1 AND closed AND len(fields) = 31
        AND file_id IN (SELECT file_id FROM file_lines WHERE is_declared_header)
)
SELECT
    file_id,
    line_no,
    texts[1] AS loan_account_no,
    texts[2] AS product_description,
    dates[3] AS loan_origination_date,
    ints[4] AS bureau_score,
    doubles[5] AS down_payment_amount,
    texts[6] AS branch_name,
    ints[7] AS res_years_at_current_city,
    ints[8] AS res_years_at_current_address,
    doubles[9] AS interest_rate,
    doubles[10] AS loan_asset_cost,
    texts[11] AS gender,
    texts[12] AS channel,
    ints[13] AS age,
    ints[14] AS number_of_installments,
    texts[15] AS res_city,
    texts[16] AS res_province,
    doubles[17] AS total_income,
    texts[18] AS asset_model,
    texts[19] AS industry,
    texts[20] AS nature_of_business,
    texts[21] AS marital_status,
    texts[22] AS manufacturer,
    texts[23] AS occupation_type,
    texts[24] AS res_resident_status,
    ints[25] AS years_in_occupation,
    texts[26] AS has_existing_loan,
    ints[27] AS number_of_dependents,
    ints[28] AS days_past_due,
    dates[29] AS label_determination_date,
    flags[30] AS label_is_mature,
    ints[31] AS target
FROM readings
