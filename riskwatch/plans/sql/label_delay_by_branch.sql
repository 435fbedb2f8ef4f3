-- uses: clean_log
WITH delays AS (
    SELECT DISTINCT ON (prediction_id)
        branch_name,
        received_at::DATE - due_on AS delay,
        count(DISTINCT days_past_due >= 90) OVER (PARTITION BY prediction_id) = 2 AS flipped
    FROM clean_log JOIN loan_outcomes USING (prediction_id)
    WHERE due_on IS NOT NULL AND days_past_due IS NOT NULL
    ORDER BY prediction_id, received_at, outcome_id
)
SELECT
    branch_name,
    count(*) AS predictions,
    avg(delay) AS mean_delay,
    quantile_cont(delay, 0.5) AS median_delay,
    quantile_cont(delay, 0.95) AS p95_delay,
    max(delay)::INT AS max_delay,
    count(*) FILTER (flipped) AS label_flips
FROM delays
GROUP BY branch_name
