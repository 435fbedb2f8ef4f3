-- uses: labelled_loans, clean_log
WITH standing AS (
    SELECT prediction_id, arg_max(days_past_due, (received_at, outcome_id)) AS days_past_due
    FROM loan_outcomes
    WHERE days_past_due IS NOT NULL AND received_at::DATE <= DATE '2026-06-04'
    GROUP BY prediction_id
), labelled AS (
    SELECT DISTINCT
        clean_log.* REPLACE (loan_asset_cost / nullif(total_income, 0) AS loan_to_income_ratio),
        coalesce((days_past_due >= 90)::INT, actual_target) AS target
    FROM clean_log LEFT JOIN standing USING (prediction_id)
    WHERE due_on <= DATE '2026-06-04' AND target IN (0, 1)
), combined AS (
    SELECT 'loans' AS source, loan_account_no AS record_id, * REPLACE (
        coalesce(loan_to_income_ratio, (SELECT median(loan_to_income_ratio) FROM clean_loans))
            AS loan_to_income_ratio
    )
    FROM labelled_loans
    UNION ALL BY NAME
    SELECT 'log' AS source, prediction_id AS record_id, * REPLACE (
        coalesce(loan_to_income_ratio, median(loan_to_income_ratio) OVER ()) AS loan_to_income_ratio
    )
    FROM labelled
), projected AS (
    SELECT
        source,
        record_id,
        bureau_score, down_payment_amount, res_years_at_current_city,
        res_years_at_current_address, interest_rate, loan_asset_cost, age, number_of_installments,
        total_income, years_in_occupation, number_of_dependents, loan_to_income_ratio, gender,
        channel, marital_status, manufacturer, occupation_type, res_resident_status,
        has_existing_loan,
        target
    FROM combined
)
SELECT * FROM projected WHERE source = 'loans' OR COLUMNS(*) IS NOT NULL
