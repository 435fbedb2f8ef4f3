"""Tests for versioned outputs, incremental tables and prediction log storage."""

import math
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskwatch.errors import EmptyInputError, MissingInputError
from riskwatch.plans.prediction_log import (
    append_log_with_backup,
    prediction_log_csv_exchange,
)
from riskwatch.schema import LOG_COLUMNS
from riskwatch.session import create_small_dataframe
from riskwatch.sources.growing import KeyedTable, get_prediction_log_table
from riskwatch.sources.storage import Location, VersionedOutput, resolve_workspace
from riskwatch.sources.tables import read_table
from tests.builders import collect_by_key, make_prediction


def test_publish_once_hides_incomplete_runs_and_is_idempotent(spark, output):
    versioned_output = VersionedOutput(resolve_workspace(spark, output) / "result")
    with pytest.raises(ZeroDivisionError):
        versioned_output.publish_once("a/b c", lambda run_dir: 1 / 0)
    with pytest.raises(MissingInputError):
        versioned_output.latest()
    for value in ("first", "second"):
        versioned_output.publish_once(
            "a/b c", lambda run_dir, value=value: (run_dir / "v").write_json(value)
        )
    assert [(run.number, run.key) for run in versioned_output.newest_first()] == [
        (2, "a/b c")
    ]
    assert (versioned_output.latest() / "v").read_json() == "first"


def test_default_workspace_is_unique_and_under_checkpoint_dir(spark):
    first = resolve_workspace(spark, None).path
    second = resolve_workspace(spark, None).path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_keyed_table_keeps_latest_record_across_compactions(spark, output):
    schema = {"key": "string", "value": "int"}
    table = KeyedTable(
        resolve_workspace(spark, output), schema, ["key"], compact_every=2
    )
    expected = {}
    assert table.read().isEmpty()
    batches = [{"a": 1, None: 1}, {"b": 2}, {"a": None}, {None: 4}, {"c": 5}]
    for batch_id, updates in enumerate(batches):
        batch_df = create_small_dataframe(
            spark, [{"key": k, "value": v} for k, v in updates.items()], schema
        )
        table.upsert(batch_df, f"batch-{batch_id}")
        table.upsert(batch_df.withColumn("value", F.lit(-1)), f"batch-{batch_id}")
        expected |= updates
        assert collect_by_key(table.read(), "key", "value") == expected


def test_append_with_backup_is_idempotent(spark, source, output):
    timestamps = [
        "2026-09-30T08:00:00",
        "2026-10-01T11:59:59",
        *["2026-10-01T12:00:00"] * 2,
    ]
    tables = source(prediction_log=[make_prediction(ts, made=ts) for ts in timestamps])
    for _ in range(2):
        report = append_log_with_backup(spark, tables, output).collect()
        assert sorted(map(tuple, report)) == [
            (date(2026, 9, 30), 1, 1, 0.5),
            (date(2026, 10, 1), 1, 3, 0.5),
        ]
    files = list(output.glob("prediction_log/prediction_date=2026-10-01/*.parquet"))
    assert len(files) == 2
    for file in files:
        file.write_text("deliberately corrupted, to show that this day is not read")
    log = get_prediction_log_table(resolve_workspace(spark, output) / "prediction_log")
    assert len(log.read_between(date(2026, 9, 30), date(2026, 9, 30)).collect()) == 1


def test_incremental_append_adds_only_new_predictions(spark, source, output):
    before_cutoff = "2026-10-01T08:00:00"
    after_cutoff = "2026-10-01T15:00:00"
    tables = source(
        prediction_log=[
            make_prediction("a", made=before_cutoff),
            make_prediction("b", made=after_cutoff),
        ]
    )
    append_log_with_backup(spark, tables, output)
    source(
        prediction_log=[
            make_prediction("late", made=before_cutoff),
            make_prediction("c", made=after_cutoff),
        ]
    )
    (daily_summary,) = append_log_with_backup(spark, tables, output).collect()
    assert (daily_summary.backup_rows, daily_summary.log_rows) == (3, 4)


def test_append_preserves_late_arriving_duplicates(spark, source, output):
    old, new = (
        make_prediction(time, made=f"2026-10-01T{time}") for time in ("08:00", "15:00")
    )
    tables = source(prediction_log=[old, new, new])
    append_log_with_backup(spark, tables, output)
    source(prediction_log=[new, old, new])
    assert append_log_with_backup(spark, tables, output).first().log_rows == 6


def log_rows(spark, *days):
    rows = [
        make_prediction(f"p{day}", made=f"2026-03-{day:02d}T10:00:00") for day in days
    ]
    return create_small_dataframe(spark, rows, LOG_COLUMNS)


def test_append_lists_only_affected_partitions_and_skips_write_without_new_rows(
    spark, output
):
    log = get_prediction_log_table(resolve_workspace(spark, output))
    log.append_new(log_rows(spark, 1, 2))
    # Deliberately add an extra partition column so partition discovery fails if this date is listed.
    (output / "prediction_date=2026-03-01/trap=1").mkdir()
    (output / "prediction_date=2026-03-01/trap=1/file").touch()
    with pytest.raises(Exception, match="(?i)conflicting"):
        log.read()

    paths_before = sorted(output.rglob("*"))
    for batch_df in (log_rows(spark), log_rows(spark, 2, 2)):
        log.append_new(batch_df)
    assert sorted(output.rglob("*")) == paths_before
    log.append_new(log_rows(spark, 2, 3, 3))
    assert log.read_between(date(2026, 3, 2), date(2026, 3, 9)).count() == 2


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, output):
    log = get_prediction_log_table(resolve_workspace(spark, output))
    log.append_new(log_rows(spark, 1))
    partition = "prediction_date=2026-03-01"
    shutil.copytree(
        output / partition,
        output / "_temporary/0/task_202601010000_0001_m_000000" / partition,
    )
    log.append_new(log_rows(spark, 1, 2))
    assert sorted(row.prediction_id for row in log.read().collect()) == ["p1", "p2"]


def test_publish_batch_lists_only_latest_run(spark, output, monkeypatch):
    versioned_output = VersionedOutput(resolve_workspace(spark, output))
    matches = Location.matches
    listed_dirs = []
    for batch_id in range(30):
        versioned_output.publish_batch(f"batch-{batch_id}", lambda run_dir: None)
    monkeypatch.setattr(
        Location, "matches", lambda *args: listed_dirs.append(args[0]) or matches(*args)
    )
    for _ in range(2):
        versioned_output.publish_batch("batch-30", lambda run_dir: None)
    assert [run_dir.path[-6:] for run_dir in listed_dirs] == ["000030", "000031"]


# Synthetic names that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_NAMES = [
    "a,b",
    '"',
    '""',
    "ends in \\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "  padded\t",
    " ",
    "#comment",
    "null",
    "\ufeffmark",
    "nul\x00byte",
    "名前 ☂ 😀",
    "long " * 5000,
]


def test_csv_exchange_round_trips_exactly(spark, source, output):
    log = [make_prediction(name, applicant_name=name) for name in EDGE_CASE_NAMES]
    log.append(
        make_prediction(
            "precise", 0.1 + 0.2, "2026-03-08T02:30:00.000001", total_income=5e-324
        )
    )
    null_like_row = make_prediction(
        "blanks", math.nan, applicant_name="", total_income=math.inf
    )
    loaded_df = prediction_log_csv_exchange(
        spark, source(prediction_log=[*log, null_like_row]), output
    )
    log.append(
        {
            **null_like_row,
            "default_probability": None,
            "applicant_name": None,
            "total_income": None,
        }
    )
    expected = {row["prediction_id"]: tuple(map(row.get, LOG_COLUMNS)) for row in log}
    assert collect_by_key(loaded_df, "prediction_id") == expected
    export_dir = output / "prediction_log_export/run=000001"
    assert (
        collect_by_key(read_table(spark, export_dir, "prediction_log"), "prediction_id")
        == expected
    )


def test_csv_exchange_raises_on_empty_log(spark, source):
    with pytest.raises(EmptyInputError):
        prediction_log_csv_exchange(spark, source(prediction_log=[]))
