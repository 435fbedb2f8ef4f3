"""Batch scoring jobs for loans with pending labels."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.decisions import decision
from riskwatch.functions.loans import expected_label_date, is_pending
from riskwatch.functions.values import parse_date
from riskwatch.models.model import Model, summarize_attributions
from riskwatch.operators.features import (
    FALLBACK_BATCH_SIZE,
    get_latest_loans,
    with_batch_median_ratio,
)
from riskwatch.operators.ordering import with_row_number
from riskwatch.operators.scoring import batch_scores
from riskwatch.session import current_utc_time
from riskwatch.sources.registry import Registry, serving_model
from riskwatch.sources.storage import Location, VersionedOutput, resolve_workspace
from riskwatch.sources.tables import read_table

logger = logging.getLogger(__name__)


def write_batch_scores(
    loans_df: DataFrame, model: Model, output_dir: Location, max_rows: int | None = None
) -> DataFrame:
    """Score loans, then write the scores to a timestamped directory and decision counts to JSON."""
    now = current_utc_time()
    scores_dir = output_dir / f"scores_{now:%Y%m%d_%H%M%S}"
    scores_df = scores_dir.write_table(batch_scores(loans_df, model, now, max_rows))
    decision_counts = dict(sorted(scores_df.groupBy("decision").count().collect()))
    (output_dir / "decision_counts.json").write_json(decision_counts)
    logger.info("Decisions of %s: %s", model.version, decision_counts)
    return scores_df


def read_batch_scores(run_dir: Location) -> DataFrame:
    """Read the scores written by :func:`write_batch_scores`."""
    (scores_dir_name,) = run_dir.matches("scores_*")
    return (run_dir / scores_dir_name).read_table()


def read_latest_batch_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores from the latest completed batch run in a workspace."""
    return read_batch_scores(
        VersionedOutput(resolve_workspace(spark, output) / "batch_scores").latest()
    )


def batch_score_pending_loans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
    model_folder: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Score every pending loan with the serving model and publish the scores and decisions.

    A completed run becomes the latest version; earlier runs are retained as timestamped versions.
    ``model_folder`` loads a saved model instead of using the latest registry. ``max_rows`` runs
    a trial on that many loans, which is published separately under ``trial_scores``.
    """
    workspace = resolve_workspace(spark, output)
    if model_folder:
        model = Model.load(Location(spark, model_folder))
    else:
        model = Registry.current(source, workspace, registry).serving_model()
    loans_df = read_table(spark, source, "loans")
    with VersionedOutput(
        workspace / ("trial_scores" if max_rows else "batch_scores")
    ).publish() as output_dir:
        return write_batch_scores(loans_df, model, output_dir, max_rows)


def score_newest_loans(
    spark: SparkSession,
    source: str,
    count: int = FALLBACK_BATCH_SIZE,
    registry: str | None = None,
) -> DataFrame:
    """Score the most recently originated loans, as a fallback when no labels are pending."""
    latest_loans_df = with_batch_median_ratio(
        get_latest_loans(read_table(spark, source, "loans"), count)
    )
    origination_date = parse_date("loan_origination_date")
    return (
        serving_model(spark, registry or source)
        .score(latest_loans_df)
        .select(
            "loan_account_no",
            origination_date.alias("loan_origination_date"),
            F.round("score", 4).alias("default_probability"),
            decision("score").alias("decision"),
            expected_label_date(origination_date).alias("expected_label_date"),
        )
    )


def _read_pending_loans(spark: SparkSession, source: str) -> DataFrame:
    return with_batch_median_ratio(
        read_table(spark, source, "loans").filter(is_pending())
    )


def branch_review_queue(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Rank each branch's pending loans that need manual review, highest risk first."""
    scored_df = serving_model(spark, registry or source).score(
        _read_pending_loans(spark, source)
    )
    flagged_df = scored_df.filter(F.col("score") >= policy.REVIEW_THRESHOLD)
    queue_df = with_row_number(
        flagged_df.select("branch_name", "loan_account_no", "score"),
        [F.desc("score"), F.asc_nulls_last("loan_account_no")],
        "queue_position",
        ["branch_name"],
    )
    return queue_df.select(
        "branch_name",
        "queue_position",
        "loan_account_no",
        F.round("score", 4).alias("default_probability"),
        decision("score").alias("decision"),
    )


def attribution_summary(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Summarize the magnitude and direction of feature attributions for pending loans."""
    model = serving_model(spark, registry or source)
    return summarize_attributions(model.explain(_read_pending_loans(spark, source)))
