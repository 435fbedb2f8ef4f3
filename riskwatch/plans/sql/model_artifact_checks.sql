-- uses: registered_versions, loan_columns
SELECT
    model_name,
    version_no,
    len(features)::INT AS feature_count,
    [
        f FOR f IN features IF lower(f) IN ('days_past_due', 'label_determination_date',
            'loan_origination_date', 'target', 'label_is_mature')
    ] AS leaked_features,
    [f FOR f IN features IF NOT list_contains(supplied, lower(f))] AS absent_features,
    missing_metrics,
    if(leaked_features || absent_features || missing_metrics = [], 'PASS', 'FAIL') AS status
FROM (
    SELECT *, (SELECT names || ['loan_to_income_ratio'] FROM loan_columns) AS supplied
    FROM registered_versions
)
