from datetime import date

import pytest

from riskwatch.errors import EmptyInputError
from riskwatch.plans import delayed_labels
from tests.builders import (
    finished_runs,
    collect_by_key,
    make_outcome,
    make_prediction,
    write_tables,
)

AS_OF = date(2026, 10, 15)
LOG = [
    *[make_prediction("corrected")] * 2,
    make_prediction("logged", actual_target=1, actual_label_arrival_date="unknown"),
    make_prediction("not due", expected_label_date="2026-10-16"),
    make_prediction("overdue"),
]
OUTCOMES = [
    make_outcome(1, "corrected", 120, "2026-06-01T08:00:00"),
    make_outcome(3, "corrected", 89, "2026-10-15T23:59:59"),
    make_outcome(2, "corrected", 95, "2026-10-15T23:59:59"),
    make_outcome(4, "corrected", None, "2026-10-15T23:59:59"),
    make_outcome(5, "overdue", 100, "2026-10-16T00:00:00"),
    make_outcome(6, "not due", 100),
    make_outcome(7, "stranger", 0),
    make_outcome(8, None, 0),
]


def make_performance_report(spark, score_label_counts):
    rows = [
        (score, label)
        for (score, label), count in score_label_counts.items()
        for _ in range(count)
    ]
    scored = spark.createDataFrame(rows, "score double, label int")
    return delayed_labels.build_performance_report(scored, AS_OF).first()


def test_metrics_match_known_confusion_matrix(spark):
    report = make_performance_report(
        spark, {(0.1, 0): 151, (0.35, 0): 177, (0.3499, 1): 38, (0.9, 1): 853}
    )
    assert (report.matured_rows_evaluated, report.actual_default_rate) == (1219, 0.7309)
    assert report[4:8] == (0.8282, 0.9574, 0.8881, 0.8236)
    assert (report.decision, report.preliminary) == (
        "NO RETRAINING REQUIRED YET",
        False,
    )


def test_single_class_has_correct_counts_and_null_auc_passes(spark):
    report = make_performance_report(spark, {(0.1, 0): 29})
    assert (report.auc_roc, report.true_negative, report.preliminary) == (
        None,
        29,
        True,
    )
    assert (report.failed_metrics, report.decision) == (
        ["f1", "recall"],
        "RETRAINING RECOMMENDED",
    )


def test_merge_uses_latest_valid_outcome_and_is_idempotent(spark, source, output):
    tables = source(prediction_log=LOG, loan_outcomes=OUTCOMES)
    merged = sorted(
        map(
            tuple,
            delayed_labels.merge_outcomes_into_log(spark, tables, output).collect(),
        )
    )
    assert merged == [
        ("corrected", True, 0, 89, AS_OF, "servicing"),
        ("logged", True, 1, None, None, "log"),
        ("not due", False, None, None, None, "none"),
        ("overdue", True, None, None, None, "none"),
    ]
    (run_dir,) = finished_runs(output / "labelled_log")
    assert set(
        collect_by_key(
            spark.read.parquet(str(run_dir / "unmatched_outcomes")), "outcome_id"
        )
    ) == {7, 8}
    rerun_result = delayed_labels.merge_outcomes_into_log(
        spark, write_tables(run_dir, loan_outcomes=OUTCOMES)
    )
    assert sorted(map(tuple, rerun_result.collect())) == merged


def test_evaluation_writes_decision_with_reasons(spark, source, output):
    tables = source(prediction_log=LOG, loan_outcomes=OUTCOMES)
    report = delayed_labels.evaluate_delayed_labels(spark, tables, output).first()
    assert (report.false_positive, report.true_positive) == (1, 1)
    assert report.failed_metrics == ["auc_roc"]
    text = (output / "delayed_evaluation/run=000001/decision.txt").read_text()
    assert (
        "RETRAINING RECOMMENDED" in text
        and "0.5 < 0.65" in text
        and "Preliminary" in text
    )


def test_evaluation_without_matured_labels_raises_and_publishes_nothing(
    spark, source, output
):
    tables = source(prediction_log=[make_prediction("overdue")], loan_outcomes=[])
    with pytest.raises(EmptyInputError, match="matured label"):
        delayed_labels.evaluate_delayed_labels(spark, tables, output)
    assert not finished_runs(output / "delayed_evaluation")
    sweep = delayed_labels.threshold_sweep(spark, tables).collect()
    assert [row.recall for row in sweep] == [0] * 6


def test_backlog_includes_months_without_predictions(spark, source):
    log = [
        make_prediction("corrected"),
        make_prediction("x", made="2026-06-30T23:00:00", expected_label_date=""),
    ]
    backlog = delayed_labels.label_backlog_by_month(
        spark, source(prediction_log=log, loan_outcomes=OUTCOMES)
    )
    assert sorted(map(tuple, backlog.collect())) == [
        (date(2026, 3, 31), 1, 0, 1, 0, 0),
        (date(2026, 4, 30), 1, 0, 1, 0, 0),
        (date(2026, 5, 31), 1, 0, 0, 0, 1),
        (date(2026, 6, 30), 2, 1, 0, 1, 0),
    ]
