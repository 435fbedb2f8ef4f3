-- uses: clean_loans
SELECT
    count(ratio) AS value_count,
    avg(ratio) AS mean,
    stddev_samp(ratio) AS std,
    min(ratio) AS minimum,
    quantile_cont(ratio, 0.25) AS p25,
    quantile_cont(ratio, 0.5) AS p50,
    quantile_cont(ratio, 0.75) AS p75,
    max(ratio) AS maximum
FROM (SELECT loan_to_income_ratio AS ratio FROM clean_loans WHERE matured)
