-- uses: evaluated_predictions
WITH days AS (
    SELECT DISTINCT model_version, prediction_timestamp::DATE AS day, since
    FROM evaluated_predictions JOIN (
        SELECT model_version, min(prediction_timestamp) AS since FROM prediction_log GROUP BY ALL
    ) USING (model_version)
), shared AS (
    SELECT a.model_version AS incumbent, b.model_version AS successor, day
    FROM days AS a JOIN days AS b USING (day)
    WHERE (a.since, a.model_version) < (b.since, b.model_version)
), sides AS (
    SELECT incumbent, successor, model_version = incumbent AS is_old, prediction_id, score, label
    FROM shared JOIN evaluated_predictions ON prediction_timestamp::DATE = day
    WHERE model_version IN (incumbent, successor)
), placements AS (
    SELECT own.*, avg((sign(own.score - other.score) + 1) / 2) AS placement
    FROM sides AS own LEFT JOIN sides AS other
        ON own.incumbent = other.incumbent AND own.successor = other.successor
        AND own.is_old = other.is_old AND own.label = 1 - other.label
    GROUP BY ALL
), classes AS (
    SELECT
        incumbent, successor, is_old, label,
        count(*) AS n, avg(placement) AS mean, var_samp(placement) / count(*) AS variance
    FROM placements GROUP BY ALL
)
SELECT
    incumbent,
    successor,
    any_value(day_count) AS shared_days,
    (sum(n) FILTER (is_old))::BIGINT AS incumbent_rows,
    (sum(n) FILTER (NOT is_old))::BIGINT AS successor_rows,
    max(mean) FILTER (is_old AND label = 1) AS incumbent_auc,
    max(mean) FILTER (NOT is_old AND label = 1) AS successor_auc,
    successor_auc - incumbent_auc AS auc_difference,
    if(count(variance) = 4, sqrt(sum(variance)), NULL) AS standard_error,
    coalesce(successor_auc >= incumbent_auc - 0.02, false) AS holds_up
FROM classes JOIN (
    SELECT incumbent, successor, count(*) AS day_count FROM shared GROUP BY ALL
) USING (incumbent, successor)
GROUP BY incumbent, successor
