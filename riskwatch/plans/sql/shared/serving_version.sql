SELECT * FROM model_versions
WHERE model_name = 'default-risk' AND stage = 'Production'
ORDER BY version_no DESC
LIMIT 1
