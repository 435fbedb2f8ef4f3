-- uses: ingest_loan_files, clean_loans
WITH winners AS (
    SELECT i.*
    FROM ingest_loan_files AS i JOIN loan_files USING (file_id)
    WHERE loan_account_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_account_no ORDER BY delivered_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT
    * EXCLUDE (file_id, line_no),
    if(loan_account_no IN (SELECT loan_account_no FROM loans), 'updated', 'inserted') AS action,
    file_id
FROM winners
UNION ALL
SELECT
    * EXCLUDE (originated, determined, matured, pending, loan_to_income_ratio) REPLACE (
        originated AS loan_origination_date,
        determined AS label_determination_date,
        if(matured OR pending, matured, NULL) AS label_is_mature
    ),
    'kept',
    NULL
FROM clean_loans ANTI JOIN winners USING (loan_account_no)
