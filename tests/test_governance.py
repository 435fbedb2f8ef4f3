"""Tests for model registry promotion and release readiness checks."""

import json

from riskwatch.plans import registry as jobs
from riskwatch.plans.release import release_readiness_checks
from tests.builders import (
    drop_column,
    collect_by_key,
    make_loan,
    make_auc_metric,
    make_prediction,
    make_registry_tables,
    version,
)

VERSIONS = [
    version(1, "Production", "close"),
    version(2, "Production", "close"),
    version(3, "Staging", "close"),
    version(1, "Production", "weak", metrics_json='{"auc_roc": 0.9}'),
    version(2, "None", "weak"),
    version(1, "Production", "unknown", metrics_json='{"auc_roc": "0.9"}'),
    version(2, "None", "unknown"),
    version(1, "None", "unmeasured"),
]
METRICS = [
    make_auc_metric("close-1", 0.7444),
    make_auc_metric("close-3", 0.5),
    make_auc_metric("close-3", 0.7388, "2026-02-01T00:00:00"),
    make_auc_metric("close-3", float("nan"), "2026-03-01T00:00:00"),
    make_auc_metric("weak-2", 0.87),
    make_auc_metric("unknown-2", 0.51),
]


def test_production_auc_falls_back_to_saved_metrics(spark, source):
    auc_df = jobs.production_auc_lookup(
        spark, source(model_versions=VERSIONS, run_metrics=METRICS)
    )
    assert sorted(map(tuple, auc_df.collect())) == [
        ("close", 1, 0.7444, "registry"),
        ("unknown", None, None, "none"),
        ("unmeasured", None, None, "none"),
        ("weak", 1, 0.9, "saved_metrics"),
    ]


def test_promotion_archives_replaced_versions_and_is_idempotent(spark, source, output):
    tables = source(model_versions=VERSIONS, run_metrics=METRICS)
    changed_df = jobs.promote_candidate_models(spark, tables, output).filter(
        "old_stage != new_stage"
    )
    assert {row[:2]: row.new_stage for row in changed_df.collect()} == {
        ("close", 1): "Archived",
        ("close", 2): "Archived",
        ("close", 3): "Production",
        ("unknown", 1): "Archived",
        ("unknown", 2): "Production",
    }
    rerun_df = jobs.promote_candidate_models(spark, output / "registry")
    assert rerun_df.filter("old_stage != new_stage").isEmpty()


def test_artifact_checks_preserve_case_and_skip_null_entries(spark, source):
    features = ["Age", None, "TARGET", "pets", "Loan_To_Income_Ratio"]
    metrics = json.dumps({"auc_roc": 1, "recall": None, "f1": True, "accuracy": 0.5})
    tables = source(
        loans=[make_loan()],
        **make_registry_tables(features=features, metrics_json=metrics)
    )
    row = jobs.model_artifact_checks(spark, tables).first()
    assert row[2:] == (5, ["TARGET"], ["pets"], ["precision", "recall", "f1"], "FAIL")


def test_release_is_ready_only_when_no_check_fails(spark, source, output):
    def run_checks(tables):
        checks = collect_by_key(
            release_readiness_checks(spark, tables, output), "check_name", "status"
        )
        assert len(checks) == 11
        report = (
            max(output.glob("release_readiness/*/report.txt")).read_text().splitlines()
        )
        return {name for name, status in checks.items() if status == "FAIL"}, report[
            -4:
        ]

    failed_checks, summary = run_checks(
        source(loans=[make_loan()], **make_registry_tables())
    )
    assert failed_checks == {
        "log_rows",
        "log_columns",
        "pending_share",
        "blank_target_share",
    }
    assert summary == ["PASS: 6", "WARN: 1", "FAIL: 4", "FINAL STATUS: NOT READY"]

    tables = source(prediction_log=[make_prediction("p")])
    assert run_checks(tables) == (
        set(),
        ["PASS: 10", "WARN: 1", "FAIL: 0", "FINAL STATUS: READY"],
    )
    drop_column(tables, "prediction_log", "label_status")
    assert run_checks(tables)[0] == {"log_columns"}
