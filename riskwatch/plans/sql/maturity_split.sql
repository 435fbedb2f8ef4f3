-- uses: clean_loans
SELECT
    count(*) AS total_loans,
    count(*) FILTER (matured) AS matured_loans,
    count(*) FILTER (NOT matured) AS unmatured_loans,
    avg(matured::INT) AS matured_share,
    avg(target) FILTER (target IN (0, 1)) AS naive_default_rate,
    avg(target) FILTER (target IN (0, 1) AND matured) AS matured_default_rate
FROM clean_loans
