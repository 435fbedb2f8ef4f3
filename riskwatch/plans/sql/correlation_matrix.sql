-- uses: labelled_loans, numeric_features
WITH variables AS (
    SELECT list(feature) || ['target'] AS names FROM numeric_features
), wanted AS (
    SELECT column_a, unnest(names) AS column_b
    FROM (SELECT names, unnest(names) AS column_a FROM variables)
), observations AS MATERIALIZED (
    SELECT row_id, name, value
    FROM (
        UNPIVOT (SELECT *, row_number() OVER () AS row_id FROM labelled_loans) ON
            bureau_score, down_payment_amount, res_years_at_current_city,
            res_years_at_current_address, interest_rate, loan_asset_cost, age,
            number_of_installments, total_income, years_in_occupation, number_of_dependents,
            loan_to_income_ratio,
            target
        INTO NAME name VALUE value
    )
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_count, CASE
        WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value)
    END AS correlation
    FROM observations AS a JOIN observations AS b USING (row_id)
    GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation, CASE
    WHEN column_b = 'target' AND column_a <> 'target' THEN row_number() OVER (
        PARTITION BY column_b, column_a = 'target'
        ORDER BY abs(correlation) DESC NULLS LAST, column_a
    )::INT
END AS target_rank
FROM wanted LEFT JOIN measured USING (column_a, column_b)
