"""Streaming jobs that process outcome reports and corrections from the servicing system."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.decisions import predicts_default
from riskwatch.functions.loans import default_label
from riskwatch.functions.metrics import CONFUSION_COUNTS, classification_rates
from riskwatch.operators import labels
from riskwatch.operators.evaluation import confusion_counts
from riskwatch.operators.joins import prepare_lookup_table
from riskwatch.schema import TABLE_SCHEMAS
from riskwatch.session import materialize, create_small_dataframe
from riskwatch.sources.growing import EventTable, KeyedTable
from riskwatch.sources.storage import Location, VersionedOutput, resolve_workspace
from riskwatch.sources.tables import stream_table
from riskwatch.streaming.runner import Stream

_LATEST_OUTCOME_COLUMNS = {
    "prediction_id": "string",
    "outcome_id": "bigint",
    "received_at": "timestamp_ntz",
    "days_past_due": "int",
    "actual_target": "int",
    "first_received_at": "timestamp_ntz",
}
_DUE_PREDICTION_COLUMNS = {
    "prediction_id": "string",
    "prediction_timestamp": "timestamp_ntz",
    "model_version": "string",
    "score": "double",
    "actual_target": "int",
}
_COUNT_COLUMNS = {
    "model_version": "string",
    **dict.fromkeys(CONFUSION_COUNTS, "bigint"),
}


def get_latest_outcomes_table(root: Location) -> KeyedTable:
    """Return the table that stores the latest outcome for each prediction."""
    return KeyedTable(
        root / "standing_outcomes", _LATEST_OUTCOME_COLUMNS, ["prediction_id"]
    )


def _compute_outcome_updates(
    latest_outcomes: KeyedTable, reports: DataFrame
) -> DataFrame:
    """Return each reported prediction's latest outcome, with prior arrears as ``days_before``."""
    stored = latest_outcomes.read(
        only=prepare_lookup_table(reports.select("prediction_id").distinct())
    )
    candidates = reports.withColumn(
        "first_received_at", F.col("received_at")
    ).unionByName(
        stored.withColumn("days_before", F.col("days_past_due")),
        allowMissingColumns=True,
    )
    return materialize(
        candidates.groupBy("prediction_id")
        .agg(
            labels.latest_report().alias("latest"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("days_before").alias("days_before"),
        )
        .select("prediction_id", "latest.*", "first_received_at", "days_before")
        .withColumn("actual_target", default_label("days_past_due"))
    )


def stream_outcome_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Upsert each prediction's latest outcome; out-of-order reports never overwrite newer ones."""
    reports = stream_table(spark, source, "loan_outcomes", files_per_batch)
    root = resolve_workspace(spark, output)
    latest_outcomes = get_latest_outcomes_table(root)
    quarantine = EventTable(
        root / "incomplete_reports",
        TABLE_SCHEMAS["loan_outcomes"],
        id_column="outcome_id",
        time_column="received_at",
        partition_column="month",
        monthly=True,
    )

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        quarantine.append_new(batch_df.filter(~labels.is_complete_report()))
        latest_outcomes.upsert(
            _compute_outcome_updates(
                latest_outcomes, batch_df.filter(labels.is_complete_report())
            ),
            batch_key,
        )

    return Stream("outcome_upsert", reports, process_batch, latest_outcomes.read).run(
        root, trigger_every
    )


class LivePerformance:
    """Confusion matrix counts per model version, updated incrementally by each micro-batch.

    A newly logged prediction is counted under its current label (``step`` 1). When a report
    arrives, the affected prediction is retracted under its old label (``step`` -1) and counted
    again under its new one.
    """

    def __init__(self, root: Location):
        self.standing = get_latest_outcomes_table(root)
        self.results = VersionedOutput(root / "results")
        self.due = EventTable(
            root / "due_predictions",
            _DUE_PREDICTION_COLUMNS,
            id_column="prediction_id",
            time_column="prediction_timestamp",
            partition_column="month",
            monthly=True,
        )

    def read(self) -> DataFrame:
        """Return the current confusion counts and classification rates."""
        if run := self.results.newest():
            return (run.folder / "performance").read_table()
        return create_small_dataframe(
            self.due.root.spark, [], _COUNT_COLUMNS
        ).withColumns(classification_rates())

    def add(self, batch_df: DataFrame, batch_key: str) -> None:
        """Idempotently apply a micro-batch of due predictions and complete reports."""
        predictions = batch_df.filter(F.isnull("outcome_id")).select(
            *_DUE_PREDICTION_COLUMNS
        )
        new_predictions = materialize(
            self.due.unseen(labels.deduplicate_predictions(predictions))
        )
        outcomes = self.standing.read(only=new_predictions.select("prediction_id"))
        new_with_outcomes = new_predictions.join(
            outcomes.select("prediction_id", "days_past_due"), "prediction_id", "left"
        )

        updates = _compute_outcome_updates(
            self.standing, batch_df.filter(F.isnotnull("outcome_id"))
        )
        arrears = prepare_lookup_table(
            updates.select("prediction_id", "days_before", "days_past_due")
        )
        affected = (
            self.due.read()
            .drop("month")
            .unionByName(new_predictions)
            .join(arrears, "prediction_id")
        )

        counts = self.read().select(*_COUNT_COLUMNS)
        counts = counts.union(self._net_counts(new_with_outcomes, days_past_due=1))
        counts = counts.union(
            self._net_counts(affected, days_before=-1, days_past_due=1)
        )
        # Publish the counts first: recomputing them on replay needs the tables' pre-batch state.
        self.results.publish_batch(
            batch_key, lambda folder: self._write(counts, folder)
        )
        self.due.append_unseen(new_predictions)
        self.standing.upsert(updates, batch_key)

    @staticmethod
    def _net_counts(predictions: DataFrame, **step_by_column: int) -> DataFrame:
        delta_structs = [
            F.struct(
                labels.derive_label(arrears_column).alias("label"),
                F.lit(step).alias("step"),
            )
            for arrears_column, step in step_by_column.items()
        ]
        deltas = predictions.select("*", F.inline(F.array(*delta_structs)))
        positives = F.expr("label * step")
        negatives = F.expr("(1 - label) * step")
        counts = confusion_counts(predicts_default("score"), positives, negatives)
        return deltas.filter(F.isnotnull("label")).groupBy("model_version").agg(*counts)

    @staticmethod
    def _write(counts: DataFrame, folder: Location) -> None:
        totals = counts.groupBy("model_version").agg(
            *[F.sum(c).alias(c) for c in CONFUSION_COUNTS]
        )
        (folder / "performance").write_table(totals.withColumns(classification_rates()))


def stream_delayed_performance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = policy.EVALUATION_DATE,
    files_per_batch: int | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Update each model version's confusion counts and rates as outcomes and corrections arrive.

    The prediction log is also streamed, so late-arriving predictions are counted without
    reprocessing any reports. Counts are stored separately for each ``as_of`` date.
    """
    predictions = stream_table(spark, source, "prediction_log", files_per_batch)
    reports = stream_table(spark, source, "loan_outcomes", files_per_batch)
    due_predictions = labels.with_logged_score(
        predictions.filter(labels.is_label_due(as_of))
    ).select(*_DUE_PREDICTION_COLUMNS)
    eligible_reports = reports.filter(
        labels.is_complete_report() & labels.received_by(as_of)
    )
    events = due_predictions.unionByName(eligible_reports, allowMissingColumns=True)
    root = resolve_workspace(spark, output) / "live_performance" / as_of.isoformat()
    performance = LivePerformance(root)
    return Stream("delayed_performance", events, performance.add, performance.read).run(
        root, trigger_every
    )
