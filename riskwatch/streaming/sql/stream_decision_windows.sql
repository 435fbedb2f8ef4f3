-- uses: clean_log
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    decision,
    count(*) AS prediction_count,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share,
    avg(default_probability) AS mean_probability
FROM (SELECT *, date_trunc('hour', prediction_timestamp) AS window_start FROM clean_log)
GROUP BY window_start, decision
