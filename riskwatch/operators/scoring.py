"""Build output records from model scores: batch scores, responses and prediction log rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.decisions import (
    LIST_SEPARATOR,
    decision,
    format_percent,
    risk_factors,
    top_reasons,
)
from riskwatch.functions.loans import expected_label_date
from riskwatch.functions.values import (
    parse_date,
    timestamp_literal,
    truncate_to_seconds,
)
from riskwatch.models.model import Model
from riskwatch.operators.features import (
    select_loans_to_score,
    validate_features,
    with_batch_median_ratio,
)
from riskwatch.schema import INPUTS, LOG_COLUMNS

_LOAN_METADATA_COLUMNS = (
    "loan_account_no",
    "loan_origination_date",
    "label_determination_date",
    "label_is_mature",
)
RESPONSE_COLUMNS = (
    "request_id",
    "applicant_name",
    "decision",
    "default_probability",
    "default_probability_percent",
    "approval_confidence",
    "top_reasons",
    "risk_factors",
    "model_version",
    "label_status",
    "expected_label_date",
)


def batch_scores(
    loans_df: DataFrame, model: Model, scored_at: datetime, max_rows: int | None = None
) -> DataFrame:
    """Return scores and decisions for loans with pending labels, or else for the latest loans."""
    validate_features(loans_df, model.features)
    return model.score(
        with_batch_median_ratio(select_loans_to_score(loans_df, max_rows))
    ).select(
        *[name for name in _LOAN_METADATA_COLUMNS if name in loans_df.columns],
        F.round("score", 4).alias("default_probability"),
        format_percent("score").alias("default_probability_percent"),
        decision("score").alias("decision"),
        F.lit(model.version).alias("model_version"),
        F.lit(policy.DEFAULT_THRESHOLD).alias("threshold"),
        F.lit(policy.PENDING_STATUS).alias("label_status"),
        expected_label_date(parse_date("loan_origination_date")).alias(
            "expected_label_date"
        ),
        timestamp_literal(scored_at).alias("scored_at"),
    )


def score_applications(applications_df: DataFrame, model: Model) -> DataFrame:
    """Add the score, decision, reasons and expected label date to accepted applications."""
    validate_features(applications_df, model.features)
    start_date = F.coalesce("loan_origination_date", F.to_date("received_at"))
    response_exprs = {
        "decision": decision("score"),
        "default_probability": F.round("score", 4),
        "default_probability_percent": format_percent("score"),
        "approval_confidence": F.round(1 - F.col("score"), 4),
        "top_reasons": top_reasons("score", "risk_factors"),
        "model_version": F.lit(model.version),
        "label_status": F.lit(policy.PENDING_STATUS),
        "expected_label_date": expected_label_date(start_date),
    }
    scored_df = model.score(applications_df).withColumn("risk_factors", risk_factors())
    return scored_df.withColumns(response_exprs).drop("score")


def build_log_records(responses_df: DataFrame) -> DataFrame:
    """Build a 37-column prediction log row for each response, with null outcome columns.

    The prediction ID is ``request:REQUEST_ID``, so reprocessing a request produces the same ID.
    """
    payload = F.struct("applicant_name", *INPUTS, "loan_origination_date")
    records_df = responses_df.withColumns(
        {
            "prediction_id": F.concat(F.lit("request:"), "request_id"),
            "prediction_timestamp": truncate_to_seconds("received_at"),
            "top_reasons": F.array_join("top_reasons", LIST_SEPARATOR),
            "risk_factors": F.array_join("risk_factors", LIST_SEPARATOR),
            "label_is_mature_at_prediction": F.lit(False),
            "actual_target": F.lit(None),
            "actual_days_past_due": F.lit(None),
            "actual_label_arrival_date": F.lit(None),
            "input_payload_json": F.to_json(payload, {"ignoreNullFields": "false"}),
        }
    )
    return records_df.selectExpr(
        *[f"CAST({name} AS {dtype})" for name, dtype in LOG_COLUMNS.items()]
    )


def logged_request_id() -> Column:
    """Extract the request ID from a :func:`build_log_records` row; null for any other row."""
    return F.regexp_extract("prediction_id", r"^request:(-?\d+)$", 1).try_cast("bigint")
