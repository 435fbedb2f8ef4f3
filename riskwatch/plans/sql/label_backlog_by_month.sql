-- uses: clean_log
WITH arrivals AS (
    SELECT prediction_id, min(received_at)::DATE AS reported_on
    FROM loan_outcomes
    WHERE days_past_due IS NOT NULL
    GROUP BY prediction_id
), predictions AS (
    SELECT DISTINCT prediction_id, prediction_timestamp::DATE AS made_on, due_on,
        least(reported_on, if(actual_target IS NULL, NULL, labelled_on)) AS arrived_on
    FROM clean_log LEFT JOIN arrivals USING (prediction_id)
), months AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(made_on)), max(made_on), INTERVAL 1 MONTH)
    )) AS as_of
    FROM predictions
)
SELECT
    as_of,
    count(*) AS predictions,
    count(*) FILTER (due_on IS NULL) AS undated,
    count(*) FILTER (due_on > as_of) AS pending,
    count(*) FILTER (due_on <= as_of AND arrived_on <= as_of) AS labelled,
    count(*) FILTER (due_on <= as_of AND (arrived_on <= as_of) IS NOT TRUE) AS overdue
FROM months JOIN predictions ON made_on <= as_of
GROUP BY as_of
