-- uses: expected_categories
-- One row per distinct request and field, with its cleaned value and whether that is valid.
WITH limits (field, kind, low, high) AS (
    VALUES
        ('bureau_score', 'int', 300, 900),
        ('down_payment_amount', 'double', 0, 1e308),
        ('res_years_at_current_city', 'int', 0, 70),
        ('res_years_at_current_address', 'int', 0, 70),
        ('interest_rate', 'double', 5, 30),
        ('loan_asset_cost', 'double', 30000, 200000),
        ('age', 'int', 18, 70),
        ('number_of_installments', 'term', NULL, NULL),
        ('total_income', 'double', 5000, 200000),
        ('years_in_occupation', 'int', 0, 60),
        ('number_of_dependents', 'int', 0, 10),
        ('applicant_name', 'name', NULL, NULL),
        ('loan_origination_date', 'date', NULL, NULL)
    UNION
    SELECT feature, 'category', NULL, NULL FROM expected_categories
), asked AS (
    SELECT
        request_id,
        received_at,
        if(json_valid(body), if(json_type(body) = 'OBJECT', body, NULL), NULL) AS document,
        unnest((SELECT list(limits) FROM limits), recursive := true)
    FROM (SELECT DISTINCT * FROM application_requests)
), sent AS (
    SELECT
        * EXCLUDE (document),
        document IS NOT NULL AS is_object,
        coalesce(json_type(document, '$.' || field), 'NULL') AS json_kind,
        json_extract_string(document, '$.' || field) AS text,
        CASE
            WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') THEN text::DOUBLE
        END AS number,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
            THEN try_cast(text AS DATE) END AS day
    FROM asked
)
SELECT sent.*, member, coalesce(CASE kind
    WHEN 'name' THEN json_kind IN ('NULL', 'VARCHAR')
    WHEN 'date' THEN json_kind = 'NULL' OR day IS NOT NULL
    WHEN 'category' THEN member IS NOT NULL
    WHEN 'term' THEN number IN (12, 18, 24, 36)
    ELSE (number BETWEEN low AND high OR (field = 'bureau_score' AND number = -1))
        AND (kind = 'double' OR number = floor(number))
END, false) AS valid
FROM sent
LEFT JOIN expected_categories ON field = feature
    AND lower(member) = lower(regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
