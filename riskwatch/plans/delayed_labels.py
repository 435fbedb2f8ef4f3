"""Evaluate logged predictions against outcomes that arrive months later."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.errors import EmptyInputError
from riskwatch.functions.decisions import LIST_SEPARATOR
from riskwatch.functions.loans import default_label
from riskwatch.functions.metrics import (
    CONFUSION_COUNTS,
    failed_metrics,
    probability_band,
)
from riskwatch.functions.values import (
    clip,
    truncate_to_month,
    parse_date,
    round_columns,
    total,
)
from riskwatch.models.logistic import fit_recalibration
from riskwatch.operators import labels
from riskwatch.operators.comparison import compare_concurrent_versions
from riskwatch.operators.evaluation import (
    compute_performance_metrics,
    cumulative_counts_by_score,
    sweep_thresholds,
)
from riskwatch.operators.joins import with_group_totals
from riskwatch.operators.quantiles import describe, cumulative_distribution, quantile
from riskwatch.sources.storage import Location, publication
from riskwatch.sources.tables import read_non_empty_table, read_table


def _read_log_and_outcomes(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "prediction_log"), read_table(
        spark, source, "loan_outcomes"
    )


def read_evaluable_predictions(
    spark: SparkSession, source: str, as_of: date
) -> DataFrame:
    """Read the predictions that can be evaluated on ``as_of``, with ``score`` and ``label``."""
    return labels.get_evaluable_predictions(
        *_read_log_and_outcomes(spark, source), as_of
    )


def _check_metric_floors(metrics_df: DataFrame) -> DataFrame:
    """Round metrics to reporting precision and check the rounded values against their floors."""
    return metrics_df.withColumns(
        round_columns("default_rate", *policy.MODEL_METRICS)
    ).withColumns(
        {
            "failed_metrics": failed_metrics(),
            "preliminary": F.col("row_count") < policy.MIN_RELIABLE_ROWS,
        }
    )


def build_performance_report(scored_df: DataFrame, as_of: date) -> DataFrame:
    """Build a single-row report with performance metrics and a retraining recommendation."""
    recommendation = F.when(F.size("failed_metrics") > 0, "RETRAINING RECOMMENDED")
    return _check_metric_floors(compute_performance_metrics(scored_df)).select(
        F.lit(as_of).alias("evaluation_date"),
        F.col("row_count").alias("matured_rows_evaluated"),
        F.col("default_rate").alias("actual_default_rate"),
        *policy.MODEL_METRICS,
        *CONFUSION_COUNTS,
        "failed_metrics",
        recommendation.otherwise("NO RETRAINING REQUIRED YET").alias("decision"),
        "preliminary",
    )


def _format_decision(report: Row) -> list[str]:
    reasons = [
        f"{name} is below its floor: {report[name]} < {policy.METRIC_FLOORS[name]}"
        for name in report.failed_metrics
    ] or ["No metric is below its floor."]
    if report.preliminary:
        reasons.append(
            f"Preliminary: fewer than {policy.MIN_RELIABLE_ROWS} rows were evaluated."
        )
    metric_cols = (
        "matured_rows_evaluated",
        "actual_default_rate",
        *policy.MODEL_METRICS,
    )
    return [
        f"Evaluation date: {report.evaluation_date}",
        f"Decision: {report.decision}",
        "Reasons:",
        *[f"- {reason}" for reason in reasons],
        "Performance:",
        *[f"- {name}: {report[name]}" for name in (*metric_cols, *CONFUSION_COUNTS)],
    ]


def write_delayed_evaluation(
    spark: SparkSession, source: str, output_dir: Location, as_of: date
) -> DataFrame:
    """Write the labelled log, the evaluated rows, the performance report and the decision."""
    log_df = read_non_empty_table(spark, source, "prediction_log")
    merged_df = labels.merge_outcomes(
        log_df, read_table(spark, source, "loan_outcomes"), as_of
    )
    labelled_log_df = (output_dir / "labelled_log").write_table(merged_df)
    evaluable_df = (output_dir / "evaluated_rows").write_table(
        labels.filter_evaluable_predictions(labelled_log_df)
    )
    report_df = (output_dir / "performance").write_table(
        build_performance_report(evaluable_df, as_of)
    )
    report_row = report_df.first()
    if not report_row.matured_rows_evaluated:
        raise EmptyInputError(
            f"No prediction in {source} has a matured label on {as_of}"
        )
    flattened_df = report_df.withColumn(
        "failed_metrics", F.array_join("failed_metrics", LIST_SEPARATOR)
    )
    (output_dir / "performance_report").write_csv(flattened_df)
    (output_dir / "decision.txt").write_lines(_format_decision(report_row))
    return report_df


def evaluate_delayed_labels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = policy.EVALUATION_DATE,
) -> DataFrame:
    """Evaluate predictions whose labels have matured and decide whether to retrain."""
    with publication(spark, output, "delayed_evaluation") as output_dir:
        return write_delayed_evaluation(spark, source, output_dir, as_of)


def merge_outcomes_into_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = policy.EVALUATION_DATE,
) -> DataFrame:
    """Publish the log with the outcomes reported so far, writing unmatched outcomes separately."""
    log_df, outcomes_df = _read_log_and_outcomes(spark, source)
    with publication(spark, output, "labelled_log") as output_dir:
        (output_dir / "unmatched_outcomes").write_table(
            labels.unmatched_outcomes(log_df, outcomes_df)
        )
        merged_df = (output_dir / "prediction_log.parquet").write_table(
            labels.merge_outcomes(log_df, outcomes_df, as_of)
        )
    return merged_df.select(
        "prediction_id",
        "label_is_mature_at_evaluation",
        "actual_target",
        "actual_days_past_due",
        parse_date("actual_label_arrival_date").alias("actual_label_arrival_date"),
        "label_source",
    )


def threshold_sweep(
    spark: SparkSession, source: str, as_of: date = policy.EVALUATION_DATE
) -> DataFrame:
    """Compute the precision-recall trade-off across the candidate decision thresholds."""
    return sweep_thresholds(read_evaluable_predictions(spark, source, as_of))


def roc_curve(
    spark: SparkSession, source: str, as_of: date = policy.EVALUATION_DATE
) -> DataFrame:
    """Return the full ROC and precision-recall curves, with one point per logged probability."""
    return cumulative_counts_by_score(
        read_evaluable_predictions(spark, source, as_of)
    ).selectExpr(
        "score AS threshold",
        "positives_through AS true_positive",
        "negatives_through AS false_positive",
        "try_divide(positives_through, positives_total) AS true_positive_rate",
        "try_divide(negatives_through, negatives_total) AS false_positive_rate",
        "positives_through / (positives_through + negatives_through) AS precision",
    )


def monthly_model_performance(
    spark: SparkSession, source: str, as_of: date = policy.EVALUATION_DATE
) -> DataFrame:
    """Compute metrics per version and prediction month, flagging months below the metric floors."""
    scored_df = read_evaluable_predictions(spark, source, as_of).withColumn(
        "prediction_month", truncate_to_month("prediction_timestamp")
    )
    return _check_metric_floors(
        compute_performance_metrics(scored_df, ["model_version", "prediction_month"])
    ).select(
        *("model_version", "prediction_month", "row_count", "default_rate"),
        *("auc_roc", "precision", "recall", "f1"),
        (F.size("failed_metrics") > 0).alias("retraining_recommended"),
        "preliminary",
    )


def calibration_table(
    spark: SparkSession, source: str, as_of: date = policy.EVALUATION_DATE
) -> DataFrame:
    """Compare predicted with observed default rates per version and probability band."""
    return (
        read_evaluable_predictions(spark, source, as_of)
        .groupBy("model_version", probability_band("score").alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("score").alias("mean_probability"),
            F.avg("label").alias("default_rate"),
            F.avg(F.expr("pow(score - label, 2)")).alias("brier_score"),
        )
    )


def logistic_recalibration(
    spark: SparkSession, source: str, as_of: date = policy.EVALUATION_DATE
) -> DataFrame:
    """Fit a logistic regression of observed outcomes on score log-odds for each model version."""
    scored_df = read_evaluable_predictions(spark, source, as_of)
    return fit_recalibration(scored_df, ["model_version"], clip("score", 0.01, 0.99))


def risk_factor_default_rates(
    spark: SparkSession, source: str, as_of: date = policy.EVALUATION_DATE
) -> DataFrame:
    """Compute the default rate and lift for each risk factor reported to applicants."""
    combinations_df = (
        read_evaluable_predictions(spark, source, as_of)
        .groupBy("risk_factors")
        .agg(
            F.count("*").alias("rows"),
            F.sum("label").alias("defaults"),
            F.sum("score").alias("scores"),
        )
    )
    default_rate = F.sum("defaults") / F.sum("rows")
    factors = F.array_distinct(F.split("risk_factors", rf"\Q{LIST_SEPARATOR}\E"))
    return (
        with_group_totals(
            combinations_df,
            [],
            {"all_defaults": F.sum("defaults"), "all_rows": F.sum("rows")},
        )
        .withColumn("risk_factor", F.explode(F.array_remove(factors, "")))
        .groupBy("risk_factor")
        .agg(
            F.sum("rows").alias("row_count"),
            default_rate.alias("default_rate"),
            (F.sum("scores") / F.sum("rows")).alias("mean_probability"),
            F.try_divide(default_rate, F.expr("first(all_defaults / all_rows)")).alias(
                "lift"
            ),
        )
    )


def label_backlog_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count pending, labelled and overdue predictions at each month end.

    Predictions are pre-aggregated by prediction, due and label arrival month, so only the cohort
    counts are exploded across month ends.
    """
    log_df, outcomes_df = _read_log_and_outcomes(spark, source)
    reports_df = outcomes_df.filter(labels.is_complete_report())
    first_reports_df = reports_df.groupBy("prediction_id").agg(
        F.min("received_at").alias("reported_at")
    )
    logged_arrival = F.when(
        F.isnotnull("actual_target"), parse_date("actual_label_arrival_date")
    )
    cohorts_df = (
        labels.deduplicate_predictions(log_df)
        .join(first_reports_df, "prediction_id", "left")
        .groupBy(
            truncate_to_month("prediction_timestamp").alias("made"),
            truncate_to_month(parse_date("expected_label_date")).alias("due"),
            F.least(
                truncate_to_month("reported_at"), truncate_to_month(logged_arrival)
            ).alias("arrived"),
        )
        .count()
    )
    status_conditions = {
        "predictions": "true",
        "undated": "due IS NULL",
        "pending": "due > month",
        "labelled": "due <= month AND arrived <= month",
        "overdue": "due <= month AND (arrived IS NULL OR arrived > month)",
    }
    return (
        with_group_totals(cohorts_df, [], {"last_month": F.max("made")})
        .withColumn(
            "month", F.expr("explode(sequence(made, last_month, INTERVAL 1 MONTH))")
        )
        .groupBy(F.last_day("month").alias("as_of"))
        .agg(
            *[
                total(F.expr(f"if({condition}, count, 0)")).alias(name)
                for name, condition in status_conditions.items()
            ]
        )
    )


def label_delay_by_branch(spark: SparkSession, source: str) -> DataFrame:
    """Measure the days from expected label date to first outcome report per servicing branch."""
    log_df, outcomes_df = _read_log_and_outcomes(spark, source)
    label = default_label("days_past_due")
    first_reports_df = (
        outcomes_df.filter(labels.is_complete_report())
        .groupBy("prediction_id")
        .agg(
            F.min(F.struct("received_at", "outcome_id", "branch_name")).alias("first"),
            (F.min(label) < F.max(label)).alias("flipped"),
        )
    )
    due_dates_df = log_df.select(
        "prediction_id", parse_date("expected_label_date").alias("due")
    )
    delay_days = F.datediff(F.to_date("first.received_at"), "due").cast("double")
    delay_counts_df = (
        labels.deduplicate_predictions(due_dates_df.dropna())
        .join(first_reports_df, "prediction_id")
        .groupBy(
            F.col("first.branch_name").alias("branch_name"), delay_days.alias("value")
        )
        .agg(F.count("*").alias("rows"), F.count_if("flipped").alias("flips"))
    )
    return (
        cumulative_distribution(delay_counts_df, ["branch_name"])
        .groupBy("branch_name")
        .agg(
            F.sum("rows").alias("predictions"),
            describe()["mean"].alias("mean_delay"),
            quantile(0.5).alias("median_delay"),
            quantile(0.95).alias("p95_delay"),
            F.max("value").cast("int").alias("max_delay"),
            F.sum("flips").alias("label_flips"),
        )
    )


def live_ab_test(
    spark: SparkSession, source: str, as_of: date = policy.EVALUATION_DATE
) -> DataFrame:
    """Compare model versions on observed outcomes for the days they shared live traffic."""
    log_df = read_table(spark, source, "prediction_log")
    return compare_concurrent_versions(
        read_evaluable_predictions(spark, source, as_of), log_df
    )
