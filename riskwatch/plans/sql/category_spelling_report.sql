-- uses: expected_categories
WITH spellings AS (
    SELECT feature, raw_value, count(*) AS row_count
    FROM (
        UNPIVOT loans ON
            gender, channel, marital_status, manufacturer, occupation_type, res_resident_status,
            has_existing_loan
        INTO NAME feature VALUE raw_value
    )
    GROUP BY ALL
)
SELECT
    s.feature,
    raw_value,
    member AS canonical_value,
    CASE WHEN member IS NULL THEN 'INVALID' WHEN member = raw_value THEN 'CANONICAL'
        ELSE 'RESPELLED' END AS status,
    row_count
FROM spellings AS s
LEFT JOIN expected_categories AS e ON s.feature = e.feature
    AND lower(member) = lower(regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
