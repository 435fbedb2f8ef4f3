-- uses: registered_versions
SELECT
    model_name,
    version_no,
    stage,
    list_sort(aliases) AS aliases,
    auc_roc,
    (SELECT count(*) FROM model_trees AS t WHERE t.version_id = v.version_id) AS tree_count,
    is_latest
FROM registered_versions AS v
