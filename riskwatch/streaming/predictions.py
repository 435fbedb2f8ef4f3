"""Streaming ingestion and monitoring of logged predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.functions.metrics import is_drift_alert
from riskwatch.functions.values import finite_or_null
from riskwatch.operators.drift import Baseline, reference_cohort
from riskwatch.operators.joins import with_group_totals
from riskwatch.schema import LOG_COLUMNS
from riskwatch.session import create_small_dataframe
from riskwatch.sources.growing import KeyedTable, get_prediction_log_table
from riskwatch.sources.storage import Location, VersionedOutput, resolve_workspace
from riskwatch.sources.tables import read_table, stream_table
from riskwatch.streaming.runner import Stream

_HOURLY_COLUMNS = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "decision": "string",
    "prediction_count": "bigint",
    "mean_probability": "double",
}


def stream_log_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Stream prediction records into the log, deduplicating redelivered records."""
    predictions = stream_table(spark, source, "prediction_log", files_per_batch)
    root = resolve_workspace(spark, output)
    log_table = get_prediction_log_table(root / "prediction_log")

    def write_batch(batch_df: DataFrame, _: str) -> None:
        log_table.append_new(batch_df)

    stream = Stream("log_dedup", predictions, write_batch, log_table.read)
    return stream.run(root, trigger_every).select(*LOG_COLUMNS)


def hourly_decisions(
    source: str, root: Location, files_per_batch: int | None = None
) -> Stream:
    """Build the stream that upserts hourly decision counts into the workspace."""
    counts = (
        stream_table(root.spark, source, "prediction_log", files_per_batch)
        .groupBy(F.window("prediction_timestamp", "1 hour"), "decision")
        .agg(
            F.count("*").alias("prediction_count"),
            F.avg(finite_or_null("default_probability")).alias("mean_probability"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    hourly_table = KeyedTable(
        root / "hourly_decisions", _HOURLY_COLUMNS, ["window_start", "decision"]
    )

    def read_with_shares() -> DataFrame:
        totals = {"hour_count": F.sum("prediction_count")}
        return with_group_totals(
            hourly_table.read(), ["window_start"], totals
        ).selectExpr(
            "window_start",
            "window_end",
            "decision",
            "prediction_count",
            "prediction_count / hour_count AS share",
            "mean_probability",
        )

    return Stream(
        "decision_windows", counts, hourly_table.upsert, read_with_shares, "update"
    )


def stream_decision_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Maintain hourly decision counts; late predictions update their event-time window."""
    root = resolve_workspace(spark, output)
    return hourly_decisions(source, root, files_per_batch).run(root, trigger_every)


def _get_or_create_baseline(
    spark: SparkSession, source: str, root: Location
) -> Baseline:
    """Load the drift baseline, creating it when the stream first starts.

    The baseline must stay fixed because the stream's counts are only valid for its bins.
    """

    def write_baseline(folder: Location) -> None:
        baseline = Baseline.of(reference_cohort(read_table(spark, source, "loans")))
        (folder / "deciles.json").write_json(list(baseline.deciles.items()))
        (folder / "cells").write_table(baseline.cells)

    baseline_dir = VersionedOutput(root / "drift_baseline").publish_once(
        "fixed", write_baseline
    )
    return Baseline(
        dict((baseline_dir / "deciles.json").read_json()),
        (baseline_dir / "cells").read_table(),
    )


def feature_drift(
    source: str, root: Location, files_per_batch: int | None = None
) -> Stream:
    """Build the stream that updates the workspace's drift report. State is one count per bin."""
    predictions = stream_table(root.spark, source, "prediction_log", files_per_batch)
    baseline = _get_or_create_baseline(root.spark, source, root)
    reports = VersionedOutput(root / "live_drift")

    def publish_report(bin_counts: DataFrame, batch_name: str) -> None:
        report = baseline.stability(bin_counts).select(
            "feature",
            "current_rows",
            F.round("psi", 4).alias("psi"),
            "status",
            is_drift_alert("status").alias("alert"),
        )
        reports.publish_batch(
            batch_name, lambda folder: (folder / "report").write_table(report)
        )

    def get_latest_report() -> DataFrame:
        if not reports.newest():
            publish_report(
                baseline.tally(create_small_dataframe(root.spark, [], LOG_COLUMNS)),
                "nothing-logged",
            )
        return (reports.latest() / "report").read_table()

    return Stream(
        "drift_monitor",
        baseline.tally(predictions),
        publish_report,
        get_latest_report,
        "complete",
    )


def stream_drift_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Monitor each feature's drift against the matured-loan baseline as predictions are logged."""
    root = resolve_workspace(spark, output)
    return feature_drift(source, root, files_per_batch).run(root, trigger_every)
