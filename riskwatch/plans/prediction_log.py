"""Jobs that append to, back up, export, audit and replay the prediction log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.decisions import decision
from riskwatch.functions.values import (
    finite_or_null,
    missing_to_null,
    timestamp_literal,
)
from riskwatch.operators.applications import find_payload_errors
from riskwatch.schema import FEATURES, LOG_COLUMNS
from riskwatch.sources.growing import EventTable, get_prediction_log_table
from riskwatch.sources.registry import serving_model
from riskwatch.sources.storage import (
    Location,
    VersionedOutput,
    publication,
    resolve_workspace,
)
from riskwatch.sources.tables import fingerprint, read_non_empty_table, read_table

LOG_CUTOVER = datetime(2026, 10, 1, 12)


def back_up_log(log_table: EventTable, backup_table: EventTable) -> None:
    """Back up the log incrementally, syncing only the dates whose row counts differ."""
    log_counts_df, backup_counts_df = (
        table.read().groupBy("prediction_date").count()
        for table in (log_table, backup_table)
    )
    stale_dates = [day for day, _ in log_counts_df.subtract(backup_counts_df).collect()]
    backup_table.catch_up_with(log_table.read_days(stale_dates))


def append_log_with_backup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutover: datetime = LOG_CUTOVER,
) -> DataFrame:
    """Load and back up pre-cutover predictions, append the rest and reconcile daily row counts.

    Reruns append only source rows that are not stored yet, including late-arriving duplicates of
    stored predictions. A retry leaves the backup in its pre-append state.
    """
    predictions_df = read_table(spark, source, "prediction_log")
    workspace = resolve_workspace(spark, output)
    log_table, backup_table = (
        get_prediction_log_table(workspace / name)
        for name in ("prediction_log", "prediction_log_backup")
    )
    is_before_cutover = F.col("prediction_timestamp") < timestamp_literal(cutover)

    def load_and_back_up_history(_: Location) -> None:
        log_table.catch_up_with(predictions_df.filter(is_before_cutover))
        back_up_log(log_table, backup_table)

    batch_name = fingerprint(spark, source, ["prediction_log"], cutover)
    VersionedOutput(workspace / "log_backups").publish_once(
        batch_name, load_and_back_up_history
    )
    log_table.catch_up_with(predictions_df.filter(~is_before_cutover))

    backup_counts_df = (
        backup_table.read()
        .groupBy("prediction_date")
        .agg(F.count("*").alias("backup_rows"))
    )
    log_by_date = log_table.read().groupBy("prediction_date")
    log_stats_df = log_by_date.agg(
        F.count("*").alias("log_rows"),
        F.avg(finite_or_null("default_probability")).alias(
            "average_default_probability"
        ),
    )
    return backup_counts_df.join(log_stats_df, "prediction_date", "right").fillna(
        0, "backup_rows"
    )


def prediction_log_csv_exchange(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the log as CSV and return the data read back from the export.

    The round trip is lossless, except that empty strings and missing numeric values become null.
    """
    log_df = read_non_empty_table(spark, source, "prediction_log")
    columns = [
        missing_to_null(name, dtype).cast(dtype).alias(name)
        for name, dtype in LOG_COLUMNS.items()
    ]
    with publication(spark, output, "prediction_log_export") as output_dir:
        return (output_dir / "prediction_log.csv").write_csv(log_df.select(*columns))


def payload_consistency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find predictions whose request payload is malformed or does not match the logged columns."""
    return find_payload_errors(read_table(spark, source, "prediction_log")).distinct()


def replay_logged_predictions(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Rescore logged applications with the current serving model and compare with the log."""
    log_df = read_table(spark, source, "prediction_log")
    predictions_df = log_df.select(
        "prediction_id", "decision", "default_probability", *FEATURES
    ).distinct()
    difference = F.col("score") - finite_or_null("default_probability")
    is_within_tolerance = F.abs(difference) < policy.REPRODUCTION_TOLERANCE
    return (
        serving_model(spark, registry or source)
        .score(predictions_df)
        .select(
            "prediction_id",
            F.col("score").alias("replayed_probability"),
            decision("score").alias("replayed_decision"),
            difference.alias("difference"),
            F.coalesce(is_within_tolerance, F.lit(False)).alias("reproduced"),
            (~decision("score").eqNullSafe(F.col("decision"))).alias(
                "decision_changed"
            ),
        )
    )
