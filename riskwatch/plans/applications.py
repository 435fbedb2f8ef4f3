"""Process raw JSON applications into decisions, quarantined requests and the prediction log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskwatch.functions.decisions import risk_factors
from riskwatch.models.model import Model
from riskwatch.operators.applications import (
    REJECTED_COLUMNS,
    get_accepted_applications,
    to_applications,
    is_accepted,
    validate_requests,
    get_rejected_requests,
)
from riskwatch.operators.scoring import (
    RESPONSE_COLUMNS,
    score_applications,
    build_log_records,
)
from riskwatch.session import materialize
from riskwatch.sources.growing import EventTable, get_prediction_log_table
from riskwatch.sources.registry import Registry, serving_model
from riskwatch.sources.storage import Location, publication, resolve_workspace
from riskwatch.sources.tables import read_table


def read_validated_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated requests with their cleaned fields and validation errors."""
    return validate_requests(
        read_table(spark, source, "application_requests").distinct()
    )


def get_quarantine_table(root: Location) -> EventTable:
    """Return the append-only table of rejected requests, partitioned by day."""
    return EventTable(
        root, REJECTED_COLUMNS, "request_id", "received_at", "received_on"
    )


def score_and_log_requests(
    requests_df: DataFrame, model: Model, root: Location
) -> DataFrame:
    """Idempotently score and log valid requests and quarantine invalid ones.

    Requests are deduplicated, validated and scored in one pass, which is materialized once.
    Rejected requests are also scored, but their scores are discarded.
    """
    validated_df = validate_requests(requests_df.dropDuplicates(["request_id"]))
    pruned_df = validated_df.withColumn("body", F.when(~is_accepted(), F.col("body")))
    scored_df = materialize(score_applications(to_applications(pruned_df), model))
    responses_df = scored_df.filter(is_accepted())
    get_quarantine_table(root / "unscored_requests").append_unseen(
        get_rejected_requests(scored_df)
    )
    get_prediction_log_table(root / "prediction_log").append_unseen(
        build_log_records(responses_df)
    )
    return responses_df


def accept_applications(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert valid requests to typed applications with canonical categories and all features."""
    applications_df = get_accepted_applications(read_validated_requests(spark, source))
    with publication(spark, output, "accepted_applications") as output_dir:
        return (output_dir / "applications").write_table(applications_df)


def quarantine_applications(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed or implausible requests with their raw body and validation errors."""
    rejected_df = get_rejected_requests(read_validated_requests(spark, source))
    with publication(spark, output, "quarantined_applications") as output_dir:
        return (output_dir / "requests").write_table(rejected_df).drop("body")


def daily_rejection_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Count rejected requests by day and reason, with their share of that day's requests."""
    errors_df = read_validated_requests(spark, source).select(
        F.to_date("received_at").alias("received_on"),
        F.posexplode_outer("errors").alias("at", "error_name"),
    )
    # A request has one row per error, so only its first row counts toward the request total.
    counts_df = errors_df.groupBy("received_on", "error_name").agg(
        F.count("*").alias("rejected_requests"),
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("requests"),
    )
    return (
        counts_df.withColumn(
            "day_requests", F.sum("requests").over(Window.partitionBy("received_on"))
        )
        .withColumn("share", F.expr("rejected_requests / day_requests"))
        .filter(F.isnotnull("error_name"))
        .drop("requests")
    )


def application_risk_factors(spark: SparkSession, source: str) -> DataFrame:
    """Return an ordered list of human-readable risk factors for each valid application."""
    applications_df = get_accepted_applications(read_validated_requests(spark, source))
    return applications_df.select("request_id", risk_factors().alias("risk_factors"))


def score_application_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Validate and score requests, log each prediction exactly once and return the decisions."""
    requests_df = read_table(spark, source, "application_requests")
    root = resolve_workspace(spark, output)
    model = Registry.current(source, root, registry).serving_model()
    return score_and_log_requests(requests_df, model, root).select(*RESPONSE_COLUMNS)


def score_attributions(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Compute exact per-feature Shapley values, in log-odds, for each application's score."""
    applications_df = get_accepted_applications(read_validated_requests(spark, source))
    return serving_model(spark, registry or source).explain(
        applications_df, ["request_id"]
    )
