-- uses: clean_loans, clean_log
SELECT 'reference' AS cohort, * FROM clean_loans WHERE matured
UNION ALL BY NAME
SELECT 'current' AS cohort, date_trunc('month', prediction_timestamp)::DATE AS month, *
FROM clean_log
