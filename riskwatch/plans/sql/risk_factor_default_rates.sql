-- uses: evaluated_predictions
SELECT
    risk_factor,
    count(*) AS row_count,
    avg(label) AS default_rate,
    avg(score) AS mean_probability,
    avg(label) / (SELECT nullif(avg(label), 0) FROM evaluated_predictions) AS lift
FROM (
    SELECT DISTINCT *, unnest(split(risk_factors, ' | ')) AS risk_factor FROM evaluated_predictions
)
WHERE risk_factor <> ''
GROUP BY risk_factor
