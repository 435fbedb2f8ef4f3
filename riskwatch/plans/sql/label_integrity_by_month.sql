-- uses: clean_loans
SELECT
    date_trunc('month', originated)::DATE AS origination_month,
    count(*) AS loan_rows,
    count(*) FILTER (days_past_due >= 90) AS derived_defaults,
    count(*) FILTER ((days_past_due >= 90)::INT <> target) AS target_mismatches,
    count(*) FILTER (NOT if(determined <= DATE '2026-06-04', matured, pending))
        AS maturity_mismatches,
    count(*) FILTER (determined < originated) AS date_order_violations,
    count(*) FILTER (years_in_occupation > age - 18) AS work_year_violations
FROM clean_loans
GROUP BY ALL
