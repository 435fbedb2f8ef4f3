-- uses: cohort_rows, categorical_features
SELECT cohort, month, feature, value, coalesce(value, 'MISSING') AS category
FROM cohort_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (
    gender, channel, marital_status, manufacturer, occupation_type, res_resident_status,
    has_existing_loan
))
