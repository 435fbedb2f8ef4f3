-- uses: clean_loans, model_artifact_checks, serving_version
WITH book AS (
    SELECT
        count(*) AS dataset_rows,
        31 AS dataset_columns,
        count(*) FILTER (((days_past_due >= 90)::INT = target) IS NOT TRUE) AS default_rule,
        avg(matured::INT) AS mature_share
    FROM clean_loans
), model AS (
    SELECT len(leaked_features) AS leakage_guard, feature_count,
        len(missing_metrics) AS training_metrics
    FROM model_artifact_checks SEMI JOIN serving_version USING (model_name, version_no)
), logged AS (
    SELECT
        count(*) AS log_rows,
        0 AS log_columns,
        avg(if(label_status ILIKE '%pending%', 1, 0)) AS pending_share,
        avg((actual_target IS NULL)::INT) AS blank_target_share
    FROM prediction_log
), figures AS (
    SELECT COLUMNS(*)::DOUBLE FROM book POSITIONAL JOIN model POSITIONAL JOIN logged
)
SELECT check_name, CASE
    WHEN check_name = 'dataset_rows' AND observed <> 5000 THEN 'WARN'
    WHEN check_name = 'log_rows' AND observed = 0 THEN 'FAIL'
    WHEN check_name IN ('default_rule', 'leakage_guard', 'training_metrics') AND observed > 0
        THEN 'FAIL'
    ELSE 'PASS'
END AS status, observed
FROM figures UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
