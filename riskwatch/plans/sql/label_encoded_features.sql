-- uses: labelled_loans
WITH classes AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
    FROM (
        SELECT DISTINCT feature, coalesce(value, 'MISSING') AS value
        FROM labelled_loans UNPIVOT INCLUDE NULLS (value FOR feature IN (
            gender, channel, marital_status, manufacturer, occupation_type, res_resident_status,
            has_existing_loan
        ))
    )
), logged AS (
    SELECT prediction_id, feature, coalesce(value, 'MISSING') AS value
    FROM prediction_log UNPIVOT INCLUDE NULLS (value FOR feature IN (
        gender, channel, marital_status, manufacturer, occupation_type, res_resident_status,
        has_existing_loan
    ))
)
SELECT
    prediction_id,
    max(if(feature = 'gender' AND code > 0, code, 0))::INT AS gender_enc,
    max(if(feature = 'channel' AND code > 0, code, 0))::INT AS channel_enc,
    max(if(feature = 'marital_status' AND code > 0, code, 0))::INT AS marital_status_enc,
    max(if(feature = 'manufacturer' AND code > 0, code, 0))::INT AS manufacturer_enc,
    max(if(feature = 'occupation_type' AND code > 0, code, 0))::INT AS occupation_type_enc,
    max(if(feature = 'res_resident_status' AND code > 0, code, 0))::INT AS res_resident_status_enc,
    max(if(feature = 'has_existing_loan' AND code > 0, code, 0))::INT AS has_existing_loan_enc
FROM logged LEFT JOIN classes USING (feature, value)
GROUP BY prediction_id
