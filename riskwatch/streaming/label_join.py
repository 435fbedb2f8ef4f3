"""Streaming join of predictions with the outcomes that arrive months later."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.loans import default_label
from riskwatch.functions.values import finite_or_null
from riskwatch.operators.joins import prepare_lookup_table
from riskwatch.operators.labels import is_complete_report
from riskwatch.session import materialize
from riskwatch.sources.growing import EventTable
from riskwatch.sources.storage import Location, resolve_workspace
from riskwatch.sources.tables import stream_table
from riskwatch.streaming.runner import Stream

WINDOW_DAYS = policy.LABEL_WINDOW_DAYS + policy.REPORTING_GRACE_DAYS

_PREDICTION_COLUMNS = {
    "prediction_id": "string",
    "prediction_timestamp": "timestamp_ntz",
    "default_probability": "double",
}
_OUTCOME_COLUMNS = {
    "outcome_id": "bigint",
    "prediction_id": "string",
    "received_at": "timestamp_ntz",
    "days_past_due": "int",
}
_PAIR_COLUMNS = {
    "outcome_id": "bigint",
    "prediction_id": "string",
    "default_probability": "double",
    "days_past_due": "int",
    "actual_target": "int",
    "latency_days": "int",
    "received_at": "timestamp_ntz",
}


class LabelJoin:
    """An incremental prediction-outcome join, with inputs and output partitioned by month.

    Months of predictions would not fit in streaming state, and a watermark would drop late rows.
    New rows are instead joined against the stored partitions that overlap the join window. All
    writes skip existing rows, so replaying a batch is idempotent.
    """

    def __init__(self, root: Location, window: timedelta):
        def make_table(
            name: str, columns: dict[str, str], id_column: str, time_column: str
        ) -> EventTable:
            return EventTable(
                root / name, columns, id_column, time_column, "month", monthly=True
            )

        self.window = window
        self.predictions = make_table(
            "logged", _PREDICTION_COLUMNS, "prediction_id", "prediction_timestamp"
        )
        self.reports = make_table(
            "reports", _OUTCOME_COLUMNS, "outcome_id", "received_at"
        )
        self.pairs = make_table("pairs", _PAIR_COLUMNS, "outcome_id", "received_at")

    def add(self, batch_df: DataFrame) -> None:
        """Store a micro-batch of predictions and reports, and append any newly matched pairs."""
        predicted_on = F.to_date("prediction_timestamp")
        received_on = F.to_date("received_at")
        date_ranges = batch_df.agg(
            F.min(predicted_on),
            F.max(predicted_on),
            F.min(received_on),
            F.max(received_on),
        )
        min_predicted, max_predicted, min_received, max_received = date_ranges.first()
        if min_predicted:
            predictions = batch_df.filter(F.isnull("outcome_id"))
            self.predictions.append_new(predictions)
            self._pair(
                predictions,
                self.reports.read_between(min_predicted, max_predicted + self.window),
            )
        if min_received:
            reports = batch_df.filter(F.isnotnull("outcome_id"))
            self.reports.append_new(reports)
            candidates = self.predictions.read_between(
                min_received - self.window, max_received
            )
            reported_ids = prepare_lookup_table(
                reports.select("prediction_id").distinct()
            )
            self._pair(
                candidates.join(reported_ids, "prediction_id", "left_semi"), reports
            )

    def _pair(self, predictions: DataFrame, reports: DataFrame) -> None:
        if reports.isEmpty():
            return
        predicted_at = F.col("prediction_timestamp")
        derived_columns = {
            "default_probability": finite_or_null("default_probability"),
            "actual_target": default_label("days_past_due"),
            "latency_days": F.datediff(
                F.to_date("received_at"), F.to_date(predicted_at)
            ),
        }
        pairs = (
            reports.select(*_OUTCOME_COLUMNS)
            .join(
                prepare_lookup_table(
                    predictions.select(*_PREDICTION_COLUMNS).distinct()
                ),
                "prediction_id",
            )
            .filter(
                F.col("received_at").between(predicted_at, predicted_at + self.window)
            )
            .withColumns(derived_columns)
        )
        self.pairs.append_new(materialize(pairs.select(*_PAIR_COLUMNS)))


def label_pairs(
    source: str,
    root: Location,
    files_per_batch: int | None = None,
    window_days: int = WINDOW_DAYS,
) -> Stream:
    """Build the stream that maintains the workspace's prediction-outcome pairs."""
    predictions = stream_table(root.spark, source, "prediction_log", files_per_batch)
    reports = stream_table(root.spark, source, "loan_outcomes", files_per_batch)
    events = predictions.select(*_PREDICTION_COLUMNS).unionByName(
        reports.filter(is_complete_report()).select(*_OUTCOME_COLUMNS),
        allowMissingColumns=True,
    )
    label_join = LabelJoin(root / "label_join", timedelta(days=window_days))
    return Stream(
        "label_join",
        events,
        lambda batch_df, _: label_join.add(materialize(batch_df)),
        lambda: label_join.pairs.read().drop("received_at", "month"),
    )


def stream_label_join(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window_days: int = WINDOW_DAYS,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Join predictions with outcomes reported within the label window, in any arrival order."""
    root = resolve_workspace(spark, output)
    return label_pairs(source, root, files_per_batch, window_days).run(
        root, trigger_every
    )
