-- uses: labelled_loans
WITH listed AS (
    SELECT *, [
        gender, channel, marital_status, manufacturer, occupation_type, res_resident_status,
        has_existing_loan
    ] AS categories
    FROM clean_loans
), vocabulary AS (
    SELECT list_sort(list(DISTINCT entry)) AS entries
    FROM (
        SELECT unnest([i || ':' || c FOR c, i IN categories]) AS entry
        FROM listed WHERE matured AND target IN (0, 1)
    )
    WHERE entry IS NOT NULL
), filled AS (
    SELECT
        * REPLACE (
            coalesce(loan_to_income_ratio, median(loan_to_income_ratio) FILTER (matured) OVER ())
                AS loan_to_income_ratio
        ),
        (SELECT coalesce(entries, []) FROM vocabulary) AS entries
    FROM listed
)
SELECT
    loan_account_no,
    [
        bureau_score, down_payment_amount, res_years_at_current_city,
        res_years_at_current_address, interest_rate, loan_asset_cost, age, number_of_installments,
        total_income, years_in_occupation, number_of_dependents, loan_to_income_ratio
    ] AS numeric_values,
    [
        11 + place FOR place IN [list_position(entries, i || ':' || c) FOR c, i IN categories]
        IF place IS NOT NULL
    ] AS hot_positions,
    12 + len(entries)::INT AS width
FROM filled
