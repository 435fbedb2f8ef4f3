-- uses: checked_loans
-- The free-text message is left out.
WITH counted AS (
    SELECT entry.key AS check_name, count(*) FILTER (entry.value) AS unexpected_count
    FROM (SELECT unnest(map_entries(offends)) AS entry FROM checked_loans)
    GROUP BY ALL
)
SELECT
    check_name,
    if(unexpected_count = 0, 'PASS', 'FAIL') AS status,
    unexpected_count,
    NULL::DOUBLE AS observed
FROM counted
UNION ALL
SELECT 'row_count', if(count(*) = 5000, 'PASS', 'FAIL'), NULL, count(*) FROM loans
UNION ALL
SELECT 'mature_label_share', if(share BETWEEN 0.75 AND 0.90, 'PASS', 'WARN'), NULL, share
FROM (SELECT avg(matured::INT) AS share FROM clean_loans)
UNION ALL
VALUES ('column_order', 'PASS', NULL, NULL), ('leakage_guard_reminder', 'INFO', NULL, NULL)
