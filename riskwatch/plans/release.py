"""Release readiness checks."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.errors import MissingInputError
from riskwatch.functions.decisions import is_label_pending
from riskwatch.functions.loans import default_label, is_matured
from riskwatch.functions.values import share_where
from riskwatch.operators.registry import leaked_features, with_saved_metrics
from riskwatch.operators.validation import with_all_columns
from riskwatch.schema import LOAN_COLUMNS, LOG_COLUMNS
from riskwatch.session import create_small_dataframe
from riskwatch.sources.registry import Registry
from riskwatch.sources.storage import VersionedOutput, resolve_workspace
from riskwatch.sources.tables import read_table

# Columns required to trace a prediction and evaluate it later.
REQUIRED_LOG_COLUMNS = {
    "prediction_id",
    "applicant_name",
    "decision",
    "default_probability",
    "label_status",
    "expected_label_date",
    "actual_target",
}

_LOAN_CHECKS = ("dataset_rows", "dataset_columns", "default_rule", "mature_share")
_MODEL_CHECKS = ("leakage_guard", "feature_count", "training_metrics")
_LOG_CHECKS = ("log_rows", "log_columns", "pending_share", "blank_target_share")
_VIOLATION_COUNT_CHECKS = (
    "default_rule",
    "leakage_guard",
    "training_metrics",
    "log_columns",
)


def _compute_loan_metrics(loans_df: DataFrame) -> DataFrame:
    is_label_consistent = default_label("days_past_due") == F.col("target")
    return with_all_columns(loans_df, LOAN_COLUMNS).agg(
        F.count("*").alias("dataset_rows"),
        F.lit(len(loans_df.columns)).alias("dataset_columns"),
        (F.count("*") - F.count_if(is_label_consistent)).alias("default_rule"),
        share_where(is_matured()).alias("mature_share"),
    )


def _compute_model_metrics(registry: Registry) -> DataFrame:
    is_serving = F.col("version_id") == registry.serving_version().version_id
    return with_saved_metrics(registry.model_versions.filter(is_serving)).select(
        F.size(leaked_features()).alias("leakage_guard"),
        F.size("features").alias("feature_count"),
        F.size("missing_metrics").alias("training_metrics"),
    )


def _compute_log_metrics(log_df: DataFrame) -> DataFrame:
    missing_columns = REQUIRED_LOG_COLUMNS - {name.lower() for name in log_df.columns}
    return with_all_columns(log_df, LOG_COLUMNS).agg(
        F.count("*").alias("log_rows"),
        F.lit(len(missing_columns)).alias("log_columns"),
        share_where(is_label_pending()).alias("pending_share"),
        share_where(F.isnull("actual_target")).alias("blank_target_share"),
    )


def _get_check_status(
    check_name: str, observed: float | None, expected_rows: int
) -> str:
    expected_sizes = {
        "dataset_rows": expected_rows,
        "dataset_columns": len(LOAN_COLUMNS),
    }
    if check_name in expected_sizes and observed != expected_sizes[check_name]:
        return "WARN"
    if (check_name in _VIOLATION_COUNT_CHECKS and observed > 0) or (
        check_name == "log_rows" and observed == 0
    ):
        return "FAIL"
    return "PASS"


def release_readiness_checks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
    expected_rows: int = policy.EXPECTED_LOAN_ROWS,
) -> DataFrame:
    """Validate the loan book, serving model, model metrics and prediction log for a release.

    A missing input fails its checks and is listed in the report; the other checks still run.
    """
    workspace = resolve_workspace(spark, output)
    check_groups = {
        _LOAN_CHECKS: lambda: _compute_loan_metrics(read_table(spark, source, "loans")),
        _MODEL_CHECKS: lambda: _compute_model_metrics(
            Registry.current(source, workspace, registry)
        ),
        _LOG_CHECKS: lambda: _compute_log_metrics(
            read_table(spark, source, "prediction_log")
        ),
    }
    results, missing_input_errors = [], []
    for check_names, compute_metrics in check_groups.items():
        try:
            metrics = compute_metrics().first()
        except MissingInputError as exc:
            missing_input_errors.append(str(exc))
            results += [
                {"check_name": name, "status": "FAIL", "observed": None}
                for name in check_names
            ]
            continue
        for name in check_names:
            status = _get_check_status(name, metrics[name], expected_rows)
            results.append(
                {"check_name": name, "status": status, "observed": metrics[name]}
            )

    status_counts = Counter(result["status"] for result in results)
    with VersionedOutput(workspace / "release_readiness").publish() as output_dir:
        (output_dir / "report.txt").write_lines(
            [
                "Release readiness",
                *missing_input_errors,
                *[
                    "[{status}] {check_name}: {observed}".format(**result)
                    for result in results
                ],
                *[
                    f"{status}: {status_counts[status]}"
                    for status in ("PASS", "WARN", "FAIL")
                ],
                f"FINAL STATUS: {'NOT READY' if status_counts['FAIL'] else 'READY'}",
            ]
        )
    return create_small_dataframe(
        spark,
        results,
        {"check_name": "string", "status": "string", "observed": "double"},
    )
