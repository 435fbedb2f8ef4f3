-- uses: serving_version
SELECT 'serving' AS model_role, version_id, version_no FROM serving_version
UNION ALL
SELECT 'challenger', arg_max(version_id, version_no), max(version_no)
FROM model_versions
WHERE model_name = 'default-risk'
