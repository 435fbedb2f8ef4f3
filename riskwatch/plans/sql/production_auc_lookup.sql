-- uses: registered_versions
WITH production AS (
    SELECT *, version_no = max(version_no) OVER (PARTITION BY model_name) AS is_highest
    FROM registered_versions
    WHERE stage = 'Production'
), chosen AS (
    SELECT DISTINCT ON (model_name) *
    FROM production
    WHERE auc_roc IS NOT NULL OR (is_highest AND saved_auc IS NOT NULL)
    ORDER BY model_name, auc_roc IS NULL, version_no DESC
)
SELECT
    model_name,
    version_no,
    coalesce(auc_roc, saved_auc) AS production_auc,
    CASE WHEN auc_roc IS NOT NULL THEN 'registry' WHEN saved_auc IS NOT NULL THEN 'saved_metrics'
        ELSE 'none' END AS source
FROM (SELECT DISTINCT model_name FROM model_versions) LEFT JOIN chosen USING (model_name)
