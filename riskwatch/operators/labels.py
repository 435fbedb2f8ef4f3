"""Join late-arriving labels from the servicing system to their predictions.

Outcome reports and the prediction log are both deduplicated by prediction ID before the join,
so large numbers of corrections or duplicates cannot cause join skew.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.functions.loans import default_label, valid_label
from riskwatch.functions.values import finite_or_null, parse_date, timestamp_literal
from riskwatch.operators.features import (
    median_ratio,
    filter_training_rows,
    with_features,
)
from riskwatch.operators.joins import prepare_lookup_table
from riskwatch.schema import FEATURES
from riskwatch.session import materialize


def is_complete_report() -> Column:
    """Check that the report has a non-null ``prediction_id`` and ``days_past_due``."""
    return F.isnotnull("prediction_id") & F.isnotnull("days_past_due")


def received_by(as_of: date) -> Column:
    """Check whether the report was received by the end of ``as_of``."""
    cutoff = datetime.combine(as_of + timedelta(days=1), time.min)
    return F.col("received_at") < timestamp_literal(cutoff)


def latest_report() -> Column:
    """Aggregate to a struct of the latest report, which supersedes earlier ones."""
    return F.max(F.struct("received_at", "outcome_id", "days_past_due"))


def is_label_due(as_of: date) -> Column:
    """Check whether the label was expected by ``as_of``; false for unparseable dates."""
    return F.coalesce(parse_date("expected_label_date") <= as_of, F.lit(False))


def derive_label(days_past_due: Column | str) -> Column:
    """Derive the label from the reported days past due, falling back to the logged label."""
    return F.coalesce(default_label(days_past_due), valid_label("actual_target"))


def deduplicate_predictions(log: DataFrame) -> DataFrame:
    """Deduplicate redelivered predictions by ``prediction_id``."""
    return log.dropDuplicates(["prediction_id"])


def _with_latest_outcome(log: DataFrame, outcomes: DataFrame, as_of: date) -> DataFrame:
    reports = outcomes.filter(is_complete_report() & received_by(as_of))
    latest_outcomes = reports.groupBy("prediction_id").agg(
        latest_report().alias("outcome")
    )
    return deduplicate_predictions(log).join(latest_outcomes, "prediction_id", "left")


def get_labelled_predictions(
    log: DataFrame, outcomes: DataFrame, as_of: date
) -> DataFrame:
    """Return deduplicated predictions whose ``label`` was due and available by ``as_of``."""
    due = _with_latest_outcome(log.filter(is_label_due(as_of)), outcomes, as_of)
    labelled = due.withColumn("label", derive_label("outcome.days_past_due")).drop(
        "outcome"
    )
    return labelled.filter(F.isnotnull("label"))


def with_logged_score(log: DataFrame) -> DataFrame:
    """Add the logged probability as ``score``, dropping rows where it is null or not finite."""
    return log.withColumn("score", finite_or_null("default_probability")).filter(
        F.isnotnull("score")
    )


def get_evaluable_predictions(
    log: DataFrame, outcomes: DataFrame, as_of: date
) -> DataFrame:
    """Return the predictions that can be evaluated on ``as_of``, with ``score`` and ``label``."""
    return get_labelled_predictions(with_logged_score(log), outcomes, as_of)


def merge_outcomes(log: DataFrame, outcomes: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate predictions and, if due, update ``actual_`` columns from the latest outcome.

    Adds ``label_is_mature_at_evaluation`` and ``label_source``. Existing columns keep their types,
    so the result is still a valid prediction log.
    """
    has_due_outcome = is_label_due(as_of) & F.isnotnull("outcome")
    outcome_cols = {
        "actual_target": default_label("outcome.days_past_due"),
        "actual_days_past_due": F.col("outcome.days_past_due"),
        "actual_label_arrival_date": F.to_date("outcome.received_at").cast("string"),
    }
    updates = {
        name: F.when(has_due_outcome, expr).otherwise(F.col(name))
        for name, expr in outcome_cols.items()
    }
    updates["label_is_mature_at_evaluation"] = is_label_due(as_of)
    updates["label_source"] = (
        F.when(has_due_outcome, "servicing")
        .when(F.isnotnull("actual_target"), "log")
        .otherwise("none")
    )
    return (
        _with_latest_outcome(log, outcomes, as_of).withColumns(updates).drop("outcome")
    )


def filter_evaluable_predictions(merged_log: DataFrame) -> DataFrame:
    """Return the same rows as :func:`get_evaluable_predictions` from a log with merged outcomes."""
    due = with_logged_score(merged_log).filter("label_is_mature_at_evaluation")
    return due.withColumn("label", valid_label("actual_target")).filter(
        F.isnotnull("label")
    )


def unmatched_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the outcome reports with no matching prediction in the log."""
    prediction_ids = prepare_lookup_table(log.select("prediction_id").distinct())
    return outcomes.join(prediction_ids, "prediction_id", "left_anti").select(
        *outcomes.columns
    )


def build_retraining_dataset(
    loans: DataFrame, log: DataFrame, outcomes: DataFrame, as_of: date
) -> DataFrame:
    """Union matured loans with logged applications that have all features and a label by ``as_of``."""
    loan_features = with_features(filter_training_rows(loans), median_ratio(loans))
    labelled = materialize(
        get_labelled_predictions(log, outcomes, as_of).select(
            "prediction_id", *FEATURES, "label"
        )
    )
    logged_features = with_features(labelled, median_ratio(labelled)).dropna(
        subset=list(FEATURES)
    )
    return loan_features.select(
        F.lit("loans").alias("source"),
        F.col("loan_account_no").alias("record_id"),
        *FEATURES,
        "target",
    ).union(logged_features.select(F.lit("log"), "prediction_id", *FEATURES, "label"))
