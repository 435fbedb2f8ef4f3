-- uses: judged_requests
WITH days AS (
    SELECT received_at::DATE AS received_on, errors,
        count(*) OVER (PARTITION BY received_at::DATE) AS day_requests
    FROM judged_requests
)
SELECT received_on, error_name, count(*) AS rejected_requests, day_requests,
    count(*) / day_requests AS share
FROM (SELECT received_on, day_requests, unnest(errors) AS error_name FROM days)
GROUP BY received_on, error_name, day_requests
