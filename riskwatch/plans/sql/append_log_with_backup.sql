-- uses: clean_log
SELECT
    prediction_timestamp::DATE AS prediction_date,
    count(*) FILTER (prediction_timestamp < TIMESTAMP '2026-10-01 12:00:00') AS backup_rows,
    count(*) AS log_rows,
    avg(default_probability) AS average_default_probability
FROM clean_log
GROUP BY ALL
