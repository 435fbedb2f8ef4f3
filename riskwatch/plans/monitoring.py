"""Drift and prediction monitoring on the prediction log, before labels are available."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.errors import FeatureError, MissingInputError
from riskwatch.functions.decisions import is_label_pending, predicts_default
from riskwatch.functions.loans import is_matured, is_pending
from riskwatch.functions.metrics import (
    PROBABILITY_BANDS,
    is_drift_alert,
    probability_band,
    psi_term,
)
from riskwatch.functions.values import (
    finite_or_null,
    truncate_to_month,
    share_where,
    timestamp_literal,
    total,
)
from riskwatch.operators import drift_reports
from riskwatch.operators.drift import (
    Baseline,
    Cohorts,
    explode_features,
    with_psi_status,
    reference_cohort,
)
from riskwatch.operators.features import with_features
from riskwatch.operators.joins import with_group_totals
from riskwatch.operators.labels import with_logged_score
from riskwatch.schema import FEATURES, NUMERIC_FEATURES
from riskwatch.session import materialize, current_utc_time, create_small_dataframe
from riskwatch.sources.storage import Location, publication
from riskwatch.sources.tables import read_non_empty_table, read_table

# Possible values of the summary's monitoring_note column.
TOO_FEW_ROWS_NOTE = (
    "Current prediction log has too few rows for reliable drift detection."
)
ENOUGH_ROWS_NOTE = "Current prediction log has enough rows for basic drift checks."

_DRIFT_COLUMNS = {
    "feature": "string",
    "wasserstein": "double",
    "jensen_shannon": "double",
    "drifted": "boolean",
    "drifted_share": "double",
    "dataset_drift": "boolean",
}


def build_drift_cohorts(spark: SparkSession, source: str) -> Cohorts:
    """Build the reference (matured loans) and current (full prediction log) drift cohorts."""
    reference_df = reference_cohort(read_table(spark, source, "loans"))
    return Cohorts(reference_df, read_table(spark, source, "prediction_log"))


def numeric_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Report drift for each numeric feature, including its population stability index (PSI)."""
    return drift_reports.numeric_report(build_drift_cohorts(spark, source))


def categorical_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each categorical feature's drift, top category and unseen categories."""
    return drift_reports.categorical_report(build_drift_cohorts(spark, source))


def psi_bin_detail(spark: SparkSession, source: str) -> DataFrame:
    """Break down each numeric feature's PSI by bin."""
    return drift_reports.bin_detail(build_drift_cohorts(spark, source))


def ks_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure numeric drift with the exact Kolmogorov-Smirnov statistic, without binning."""
    return drift_reports.ks_report(build_drift_cohorts(spark, source))


def chi_square_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure categorical drift with the chi-square statistic."""
    return drift_reports.chi_square_report(build_drift_cohorts(spark, source))


def data_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Profile every feature in the matured loans and the prediction log, side by side."""
    return drift_reports.quality_report(build_drift_cohorts(spark, source))


def approx_numeric_drift(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute numeric drift from approximate deciles, in two scans regardless of cohort size."""
    return drift_reports.sketched_numeric_report(
        build_drift_cohorts(spark, source), rank_error
    )


def decision_monitoring(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of decisions in the prediction log."""
    return _decision_shares(
        read_table(spark, source, "prediction_log").groupBy("decision").count()
    )


def _decision_shares(counts_df: DataFrame) -> DataFrame:
    share = F.round(F.expr("count / all_rows"), 4).alias("share")
    return with_group_totals(counts_df, [], {"all_rows": F.sum("count")}).select(
        "decision", "count", share
    )


def write_monitoring(
    spark: SparkSession, source: str, output_dir: Location
) -> DataFrame:
    """Write the four monitoring reports as CSV and return the stored summary."""
    log_df = read_non_empty_table(spark, source, "prediction_log")
    cohorts = build_drift_cohorts(spark, source)
    numeric_df = (output_dir / "numeric_drift").write_csv(
        drift_reports.numeric_report(cohorts)
    )
    categorical_df = (output_dir / "categorical_drift").write_csv(
        drift_reports.categorical_report(cohorts)
    )

    probability = finite_or_null("default_probability")
    alert_count = F.count_if(is_drift_alert("status"))
    decision_stats_df = materialize(
        log_df.groupBy("decision").agg(
            F.count("*").alias("count"),
            F.count(probability).alias("scored"),
            F.sum(probability).alias("score_sum"),
            F.max(probability).alias("highest"),
            F.count_if(is_label_pending()).alias("pending"),
            F.count_if(F.isnull("actual_target")).alias("blank"),
        )
    )
    (output_dir / "decisions").write_csv(_decision_shares(decision_stats_df))

    def ratio_of_sums(numerator: str, denominator: str) -> Column:
        return F.round(F.try_divide(F.sum(numerator), F.sum(denominator)), 4)

    metrics_df = decision_stats_df.agg(
        F.sum("count").alias("current_logged_predictions"),
        ratio_of_sums("score_sum", "scored").alias("average_default_probability"),
        F.round(F.max("highest"), 4).alias("max_default_probability"),
        ratio_of_sums("pending", "count").alias("pending_label_share"),
        ratio_of_sums("blank", "count").alias("actual_target_blank_share"),
    )
    has_too_few_rows = F.col("current_logged_predictions") < policy.MIN_RELIABLE_ROWS
    summary_df = metrics_df.select(
        timestamp_literal(current_utc_time()).alias("report_generated_at"),
        cohorts.rows.agg(total("reference"))
        .scalar()
        .alias("reference_rows_matured_training"),
        "*",
        numeric_df.agg(alert_count).scalar().alias("numeric_drift_alert_count"),
        categorical_df.agg(alert_count).scalar().alias("categorical_drift_alert_count"),
        F.when(has_too_few_rows, TOO_FEW_ROWS_NOTE)
        .otherwise(ENOUGH_ROWS_NOTE)
        .alias("monitoring_note"),
    )
    return (output_dir / "summary").write_csv(summary_df)


def monitor_predictions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish monitoring reports comparing the log with matured loans, and return the summary."""
    with publication(spark, output, "monitoring") as output_dir:
        return write_monitoring(spark, source, output_dir)


def data_drift_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test every feature for drift and flag dataset-level drift.

    If an input or feature is missing, write a ``placeholder.json`` naming it and return an empty
    DataFrame, so that dashboards always have a report to read.
    """
    with publication(spark, output, "data_drift") as output_dir:
        try:
            cohorts = build_drift_cohorts(spark, source)
            if cohorts.absent:
                raise FeatureError(f"Features are absent: {', '.join(cohorts.absent)}")
        except (MissingInputError, FeatureError) as exc:
            (output_dir / "placeholder.json").write_json(
                {"status": "NO_DATA", "message": str(exc)}
            )
            return create_small_dataframe(spark, [], _DRIFT_COLUMNS)
        (output_dir / "profile").write_table(drift_reports.quality_report(cohorts))
        return (output_dir / "drift").write_table(drift_reports.dataset_report(cohorts))


def monthly_feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute each feature's monthly PSI against the matured loan baseline."""
    baseline = Baseline.of(reference_cohort(read_table(spark, source, "loans")))
    log_df = read_table(spark, source, "prediction_log").select(
        truncate_to_month("prediction_timestamp").alias("prediction_month"), *FEATURES
    )
    monthly_df = baseline.stability(
        baseline.tally(log_df, ["prediction_month"]), ["prediction_month"]
    )
    return monthly_df.select(
        "prediction_month", "feature", "current_rows", "psi", "status"
    )


def branch_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute numeric feature PSI between each branch's pending and matured loans."""
    loans_df = with_features(
        read_table(spark, source, "loans").filter(F.isnotnull("branch_name"))
    )
    cohorts = Cohorts(
        loans_df.filter(is_matured()), loans_df.filter(is_pending()), ["branch_name"]
    )
    cohort_sizes_df = loans_df.groupBy("branch_name").agg(
        F.count_if(is_matured()).alias("reference_rows"),
        F.count_if(is_pending()).alias("current_rows"),
    )
    group_keys = ["branch_name", "feature"]
    psi_df = with_psi_status(
        explode_features(cohort_sizes_df, NUMERIC_FEATURES),
        cohorts.numeric_cells(),
        group_keys,
    )
    return psi_df.select(*group_keys, "reference_rows", "current_rows", "psi", "status")


def weekly_score_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly score statistics and week-over-week PSI for each model version."""
    band, row_count = F.col("band"), F.count("*")
    weekly_df = (
        with_logged_score(read_table(spark, source, "prediction_log"))
        .withColumn("band", probability_band("score"))
        .groupBy(
            "model_version",
            F.trunc(F.to_date("prediction_timestamp"), "week").alias("week_start"),
        )
        .agg(
            row_count.alias("row_count"),
            F.avg("score").alias("mean_probability"),
            share_where(predicts_default("score")).alias("high_risk_share"),
            F.array(*[share_where(band == n) for n in range(PROBABILITY_BANDS)]).alias(
                "shares"
            ),
        )
    )
    # Each window partition holds only one row per week.
    week_window = Window.partitionBy("model_version").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    psi_terms = F.zip_with("shares_before", "shares", psi_term)
    return (
        weekly_df.withColumn(
            "shares_before", F.when(is_consecutive, F.lag("shares").over(week_window))
        )
        .withColumn(
            "psi", F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
        )
        .drop("shares", "shares_before")
    )
