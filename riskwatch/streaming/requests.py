"""Streaming validation and scoring of application requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.functions.values import empty_string_array
from riskwatch.operators.applications import (
    ACCEPTED_COLUMNS,
    get_accepted_applications,
    validate_requests,
    get_rejected_requests,
)
from riskwatch.operators.features import validate_features
from riskwatch.operators.scoring import logged_request_id
from riskwatch.plans.applications import score_and_log_requests, get_quarantine_table
from riskwatch.schema import LOG_COLUMNS
from riskwatch.session import materialize, create_small_dataframe
from riskwatch.sources.growing import EventTable, get_prediction_log_table
from riskwatch.sources.registry import Registry
from riskwatch.sources.storage import Location, resolve_workspace
from riskwatch.sources.tables import stream_table
from riskwatch.streaming.runner import Stream


def stream_validate_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Deduplicate and validate requests, routing each to the accepted or quarantine table."""
    requests = stream_table(spark, source, "application_requests", files_per_batch)
    root = resolve_workspace(spark, output)
    accepted_table = EventTable(
        root / "accepted_requests",
        ACCEPTED_COLUMNS,
        "request_id",
        "received_at",
        "received_on",
    )
    quarantine_table = get_quarantine_table(root / "rejected_requests")

    def route_batch(batch_df: DataFrame, _: str) -> None:
        validated_df = materialize(
            validate_requests(batch_df.dropDuplicates(["request_id"]))
        )
        accepted_table.append_unseen(get_accepted_applications(validated_df))
        quarantine_table.append_unseen(get_rejected_requests(validated_df))

    def read_validation_results() -> DataFrame:
        status_columns = [
            F.lit("accepted").alias("status"),
            empty_string_array().alias("errors"),
        ]
        accepted_df = accepted_table.read().select(
            "request_id", "received_at", *status_columns
        )
        return accepted_df.union(
            quarantine_table.read().select(
                "request_id", "received_at", F.lit("rejected"), "errors"
            )
        )

    return Stream(
        "validate_requests", requests, route_batch, read_validation_results
    ).run(root, trigger_every)


def build_scoring_stream(
    source: str,
    root: Location,
    registry: str | None = None,
    files_per_batch: int | None = None,
) -> Stream:
    """Build the stream that scores requests and appends them to the workspace's prediction log."""
    model = Registry.current(source, root, registry).serving_model()
    requests = stream_table(root.spark, source, "application_requests", files_per_batch)
    validate_features(
        create_small_dataframe(root.spark, [], ACCEPTED_COLUMNS), model.features
    )

    def score_batch(batch_df: DataFrame, _: str) -> None:
        score_and_log_requests(batch_df, model, root)

    def read_scored_requests() -> DataFrame:
        log_df = get_prediction_log_table(root / "prediction_log").read()
        predictions = log_df.select(
            logged_request_id().alias("request_id"), *LOG_COLUMNS
        )
        return predictions.filter(F.isnotnull("request_id"))

    return Stream("score_requests", requests, score_batch, read_scored_requests)


def stream_score_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Score each incoming request and append it to the prediction log exactly once."""
    root = resolve_workspace(spark, output)
    return build_scoring_stream(source, root, registry, files_per_batch).run(
        root, trigger_every
    )
