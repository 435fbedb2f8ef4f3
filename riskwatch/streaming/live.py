"""Scoring and monitoring streams that share one prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.operators.joins import with_group_totals
from riskwatch.sources.growing import get_prediction_log_table
from riskwatch.sources.storage import VersionedOutput, resolve_workspace
from riskwatch.sources.tables import fingerprint, read_table
from riskwatch.streaming.label_join import label_pairs
from riskwatch.streaming.predictions import feature_drift, hourly_decisions
from riskwatch.streaming.requests import build_scoring_stream
from riskwatch.streaming.runner import run_streams


def live_scoring_and_monitoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
    trigger_every: str | None = None,
) -> DataFrame:
    """Score incoming requests into a log consumed by the drift, decision and label monitors.

    The workspace log is seeded from the source log. With ``trigger_every`` all four streams keep
    running concurrently; otherwise scoring runs first and the monitors then catch up. Batch jobs
    read the same log if the workspace is listed first in their sources. The result has one row per
    feature, one per decision, and one summarizing the prediction-outcome pairs.
    """
    root = resolve_workspace(spark, output)
    prediction_log = get_prediction_log_table(root / "prediction_log")
    VersionedOutput(root / "log_imports").publish_once(
        fingerprint(spark, source, ["prediction_log"]),
        lambda _: prediction_log.catch_up_with(
            read_table(spark, source, "prediction_log")
        ),
    )
    scoring = build_scoring_stream(source, root, registry)
    monitor_source = f"{root},{source}"
    monitors = [
        build(monitor_source, root)
        for build in (feature_drift, hourly_decisions, label_pairs)
    ]
    for streams in [[scoring, *monitors]] if trigger_every else [[scoring], monitors]:
        run_streams(streams, root, trigger_every)
    return _build_overview(*[monitor.result() for monitor in monitors])


def _build_overview(
    drift: DataFrame, hourly_counts: DataFrame, pairs: DataFrame
) -> DataFrame:
    drift_summary = drift.selectExpr(
        "'drift' AS monitor",
        "feature AS item",
        "current_rows AS row_count",
        "psi AS figure",
        "status",
    )
    counts = hourly_counts.groupBy("decision").agg(
        F.sum("prediction_count").alias("rows")
    )
    decision_summary = with_group_totals(
        counts, [], {"all_rows": F.sum("rows")}
    ).selectExpr("'decisions'", "decision", "rows", "rows / all_rows", "NULL")
    label_summary = pairs.selectExpr(
        "'labels'", "'paired'", "count(*)", "avg(actual_target)", "NULL"
    )
    return drift_summary.union(decision_summary).union(label_summary)
