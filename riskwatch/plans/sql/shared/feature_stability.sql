-- uses: numeric_drift_report, categorical_drift_report
SELECT *, status IN ('MODERATE_SHIFT', 'SIGNIFICANT_SHIFT') AS alert
FROM (
    SELECT feature, psi, status, true AS is_numeric FROM numeric_drift_report
    UNION ALL
    SELECT feature, psi, status, false FROM categorical_drift_report
)
