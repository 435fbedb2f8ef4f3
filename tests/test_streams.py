"""Streaming results match the batch equivalent regardless of arrival order, batching and restarts."""

import math
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from riskwatch.catalog import JOBS
from riskwatch.reference_sql import load_statements
from riskwatch.schema import FEATURES
from riskwatch.sources.growing import EventTable
from riskwatch.sources.storage import Location, VersionedOutput, resolve_workspace
from riskwatch.sources.tables import read_table
from riskwatch.streaming.live import live_scoring_and_monitoring
from tests.builders import (
    make_outcome,
    make_prediction,
    random_loans,
    make_registry_tables,
    make_request,
)
from tests.comparison import assert_same_rows, run_sql

EARLY_PREDICTION = make_prediction(
    "early", 0.2, "2025-09-01T10:59:59", expected_label_date="2025-11-30"
)
LABELLED_PREDICTION = make_prediction(
    "logged", 0.6, actual_target=1, model_version=None
)
CORRECTION = make_outcome(5, "early", 120, "2025-12-30T10:59:59")

# Three input batches with cross-batch duplicates, late rows, and outcomes that precede their prediction.
DELIVERIES = [
    {
        "application_requests": [
            make_request(1),
            make_request(2, None),
            make_request(1),
        ],
        "prediction_log": [
            LABELLED_PREDICTION,
            make_prediction("gap", math.nan, decision=None),
            LABELLED_PREDICTION,
        ],
        "loan_outcomes": [
            CORRECTION,
            make_outcome(1, None, 3),
            make_outcome(2, "gap", 0),
        ],
    },
    {
        "application_requests": [
            make_request(3, received="2020-01-01T00:00:00", age=71),
            make_request(2, None),
        ],
        "prediction_log": [
            EARLY_PREDICTION,
            make_prediction("new", 0.35, channel="KIOSK", total_income=9000.0),
        ],
        "loan_outcomes": [
            make_outcome(3, "early", 10, "2025-12-01T00:00:00"),
            make_outcome(4, "logged", 5),
        ],
    },
    {
        "application_requests": [
            make_request(1),
            make_request(4, received="2020-01-01T00:00:00.5"),
        ],
        "prediction_log": [LABELLED_PREDICTION, EARLY_PREDICTION],
        "loan_outcomes": [
            CORRECTION,
            make_outcome(6, "early", 95, "2025-12-30T11:00:00"),
            make_outcome(7, "new", None),
            make_outcome(8, "logged", 91),
            make_outcome(9, "new", 200, "2026-10-16T00:00:00"),
        ],
    },
]

# Each stream's source tables, and the output to inject a commit failure into.
STREAMS = {
    "stream_validate_requests": (["application_requests"], "rejected_requests"),
    "stream_score_requests": (["application_requests"], "prediction_log"),
    "stream_log_dedup": (["prediction_log"], "prediction_log"),
    "stream_decision_windows": (["prediction_log"], "hourly_decisions"),
    "stream_drift_monitor": (["prediction_log"], "live_drift"),
    "stream_label_join": (["prediction_log", "loan_outcomes"], "pairs"),
    "stream_outcome_upsert": (["loan_outcomes"], "standing_outcomes"),
    "stream_delayed_performance": (["loan_outcomes"], "standing_outcomes"),
}

# Selected columns of each final result, computed by hand from DELIVERIES. All reference loans
# share one channel, as do six of the seven log rows.
CHANNEL_PSI = (6 / 7 - 1) * math.log(6 / 7) + (1 / 7 - 1e-4) * math.log(1 / 7 / 1e-4)
EXPECTED = {
    "stream_validate_requests": (
        ["request_id", "status", "array_join(errors, ',')"],
        {
            (1, "accepted", ""),
            (2, "rejected", "body"),
            (3, "rejected", "age"),
            (4, "accepted", ""),
        },
    ),
    "stream_score_requests": (
        ["request_id", "default_probability", "decision", "expected_label_date"],
        {(1, 0.1192, "APPROVED", "2027-01-18"), (4, 0.1192, "APPROVED", "2020-03-31")},
    ),
    "stream_log_dedup": (
        ["prediction_id"],
        {("logged",), ("gap",), ("early",), ("new",)},
    ),
    "stream_decision_windows": (
        [
            "string(window_end)",
            "decision",
            "prediction_count",
            "round(mean_probability, 9)",
        ],
        {
            ("2025-09-01 11:00:00", "APPROVED", 2, 0.2),
            ("2026-03-01 11:00:00", "APPROVED", 4, 0.5375),
            ("2026-03-01 11:00:00", None, 1, None),
        },
    ),
    "stream_drift_monitor": (
        ["feature", "current_rows", "psi", "alert"],
        {("gender", 7, 0.0, False), ("channel", 7, round(CHANNEL_PSI, 4), False)},
    ),
    "stream_label_join": (
        ["outcome_id", "actual_target", "latency_days"],
        {(2, 0, 92), (3, 0, 91), (4, 0, 92), (5, 1, 120), (8, 1, 92)},
    ),
    "stream_outcome_upsert": (
        ["prediction_id", "outcome_id", "actual_target", "day(first_received_at)"],
        {("early", 6, 1, 1), ("gap", 2, 0, 1), ("logged", 8, 1, 1), ("new", 9, 1, 16)},
    ),
    "stream_delayed_performance": (
        [
            "model_version",
            "true_negative",
            "false_positive",
            "false_negative",
            "true_positive",
        ],
        {("v1", 0, 0, 1, 0), (None, 0, 0, 0, 1)},
    ),
}


def inject_failure(patch, output_name, after_commit):
    """Raise OSError just before or just after a batch is committed to the named output."""
    write_lines = Location.write_lines
    write_events = EventTable._write

    def write_with_failure(should_fail, write):
        if after_commit or not should_fail:
            write()
        if should_fail:
            raise OSError("stopped on purpose")

    def patched_write_lines(location, lines):
        is_marker = f"/{output_name}/" in location.path and "_FINISHED" in location.path
        write_with_failure(is_marker, lambda: write_lines(location, lines))

    def patched_write_events(table, events):
        write_with_failure(
            table.root.path.endswith(f"/{output_name}"),
            lambda: write_events(table, events),
        )

    patch.setattr(Location, "write_lines", patched_write_lines)
    patch.setattr(EventTable, "_write", patched_write_events)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_output_is_exactly_once_across_commit_failures(
    spark, source, output, monkeypatch, configure, name
):
    configure("spark.sql.shuffle.partitions", "2")
    streamed_tables, output_name = STREAMS[name]
    tables = source(loans=random_loans(200), **make_registry_tables())
    if "prediction_log" not in streamed_tables:
        source(
            prediction_log=[
                row for batch in DELIVERIES for row in batch["prediction_log"]
            ]
        )

    def run_stream():
        return JOBS[name](spark, tables, output, files_per_batch=1)

    for batch, after_commit in zip(DELIVERIES, (None, False, True), strict=True):
        source(**{table: batch[table] for table in streamed_tables})
        if after_commit is None:
            run_stream()
            continue
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            inject_failure(patch, output_name, after_commit)
            run_stream()

    result_df = run_stream()
    assert_same_rows(result_df.toArrow(), run_sql(load_statements()[name], tables))
    columns, expected = EXPECTED[name]
    actual = set(map(tuple, result_df.selectExpr(*columns).collect()))
    assert actual == expected or (name == "stream_drift_monitor" and actual > expected)


def test_delayed_performance_counts_new_predictions_without_rereading_outcomes(
    spark, source, output
):
    tables = source(
        prediction_log=[make_prediction("a", 0.1)],
        loan_outcomes=[make_outcome(1, "b", 120)],
    )
    assert JOBS["stream_delayed_performance"](spark, tables, output).isEmpty()
    Path(tables, "loan_outcomes.parquet/0.parquet").write_text("deliberately corrupted")
    source(
        prediction_log=[make_prediction("b", 0.9)] * 2,
        loan_outcomes=[make_outcome(2, "a", 0)],
    )
    counts = JOBS["stream_delayed_performance"](spark, tables, output).first()
    assert counts[:5] == ("v1", 1, 0, 0, 1)


def test_monitoring_streams_consume_scoring_stream_output(spark, source, output):
    outcome = make_outcome(1, "request:1", 95, "2027-01-20T00:00:00")
    tables = source(
        loans=random_loans(200), loan_outcomes=[outcome], **make_registry_tables()
    )
    source(
        application_requests=[
            make_request(1),
            make_request(2, None),
            make_request(3),
            make_request(1),
        ]
    )
    JOBS["stream_score_requests"](spark, tables, output)

    def get_first_row(job_name):
        return JOBS[job_name](spark, f"{output},{tables}", output).first()

    assert get_first_row("stream_decision_windows")[2:5] == ("APPROVED", 2, 1.0)
    assert get_first_row("stream_drift_monitor").current_rows == 2
    assert tuple(get_first_row("stream_label_join")) == (
        1,
        "request:1",
        0.1192,
        95,
        1,
        92,
    )


def test_live_monitors_process_new_predictions_without_restart(
    spark, source, output, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    tables = source(loans=random_loans(200), **DELIVERIES[0], **make_registry_tables())

    def wait_for_drift_report(min_rows, future):
        reports = VersionedOutput(resolve_workspace(spark, output) / "live_drift")
        deadline = time.monotonic() + 180
        while (
            not reports.newest()
            or (reports.latest() / "report").read_table().first()[1] < min_rows
        ):
            assert not future.done() and time.monotonic() < deadline, future.result(0)
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live_scoring_and_monitoring, spark, tables, output, None, "1 second"
        )
        try:
            wait_for_drift_report(4, future)
            source(
                application_requests=[
                    make_request(1),
                    make_request(5, has_existing_loan="Yes"),
                ]
            )
            wait_for_drift_report(5, future)
        finally:
            for query in spark.streams.active:
                query.stop()

    source(loan_outcomes=[make_outcome(20, "request:5", 100, "2027-01-20T00:00:00")])
    overview_df = live_scoring_and_monitoring(spark, tables, output)
    actual = {row[:2]: row[2:4] for row in overview_df.collect()}
    assert {actual.pop(("drift", feature))[0] for feature in FEATURES} == {5}
    assert actual == {
        ("decisions", "APPROVED"): (3, 0.6),
        ("decisions", "HIGH_RISK_MANUAL_REVIEW"): (1, 0.2),
        ("decisions", None): (1, 0.2),
        ("labels", "paired"): (2, 0.5),
    }
    assert read_table(spark, f"{output},{tables}", "prediction_log").count() == 5
