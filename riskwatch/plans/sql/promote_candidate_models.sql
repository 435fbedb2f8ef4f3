-- uses: production_auc_lookup
WITH judged AS (
    SELECT
        v.*,
        is_latest AND stage IN ('None', 'Staging') AS is_candidate,
        is_candidate AND auc_roc >= coalesce(production_auc - 0.02, auc_roc) AS promoted
    FROM registered_versions AS v JOIN production_auc_lookup USING (model_name)
)
SELECT model_name, version_no, is_candidate, stage AS old_stage, CASE
    WHEN promoted THEN 'Production'
    WHEN stage = 'Production' AND bool_or(promoted) OVER (PARTITION BY model_name) THEN 'Archived'
    ELSE stage
END AS new_stage
FROM judged
