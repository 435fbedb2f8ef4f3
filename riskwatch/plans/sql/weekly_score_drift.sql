-- uses: clean_log
WITH weeks AS (
    SELECT
        model_version,
        date_trunc('week', prediction_timestamp)::DATE AS week_start,
        count(*) AS row_count,
        avg(default_probability) AS mean_probability,
        avg((default_probability >= 0.35)::INT) AS high_risk_share,
        histogram(len([cut FOR cut IN range(1, 10) IF default_probability >= cut / 10])) AS bands
    FROM clean_log
    WHERE default_probability IS NOT NULL
    GROUP BY ALL
), shared AS (
    SELECT *, [coalesce(bands[band] / row_count, 0.0001) FOR band IN range(10)] AS shares FROM weeks
)
SELECT
    c.* EXCLUDE (bands, shares),
    list_sum([(c.shares[i] - r.shares[i]) * ln(c.shares[i] / r.shares[i]) FOR i IN range(1, 11)])
        AS psi
FROM shared AS c
LEFT JOIN shared AS r
    ON c.model_version IS NOT DISTINCT FROM r.model_version AND r.week_start = c.week_start - 7
