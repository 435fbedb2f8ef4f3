-- uses: evaluated_predictions
SELECT
    model_version,
    len([cut FOR cut IN range(1, 10) IF score >= cut / 10])::INT AS band,
    count(*) AS row_count,
    avg(score) AS mean_probability,
    avg(label) AS default_rate,
    avg((score - label) ** 2) AS brier_score
FROM evaluated_predictions
GROUP BY ALL
