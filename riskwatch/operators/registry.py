"""Validation and promotion rules for the model registry, which has a few rows per trained model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.json_text import json_number, json_object
from riskwatch.functions.metrics import is_within_auc_tolerance
from riskwatch.functions.values import (
    finite_or_null,
    matching_condition_names,
    matches_ignore_case,
)
from riskwatch.schema import LEAKAGE_COLUMNS


def is_latest_version() -> Column:
    """Check whether the row has the highest version number for its model name."""
    return F.col("version_no") == F.max("version_no").over(
        Window.partitionBy("model_name")
    )


def leaked_features() -> Column:
    """Return the version's declared features that would cause target leakage."""
    return F.filter(
        "features", lambda name: matches_ignore_case(name, *LEAKAGE_COLUMNS)
    )


def with_saved_metrics(versions_df: DataFrame) -> DataFrame:
    """Add ``saved_auc`` and ``missing_metrics`` (absent or non-numeric) from ``metrics_json``."""
    metrics = {
        name: json_number(F.col(f"_saved.{name}")) for name in policy.MODEL_METRICS
    }
    return (
        versions_df.withColumn(
            "_saved", json_object("metrics_json", policy.MODEL_METRICS)
        )
        .withColumn("saved_auc", metrics["auc_roc"])
        .withColumn(
            "missing_metrics",
            matching_condition_names({k: v.isNull() for k, v in metrics.items()}),
        )
        .drop("_saved")
    )


def with_run_auc(versions_df: DataFrame, run_metrics_df: DataFrame) -> DataFrame:
    """Add ``auc_roc``, the latest finite AUC logged by the version's training run."""
    auc_df = run_metrics_df.filter(
        (F.col("metric") == "auc_roc") & finite_or_null("metric_value").isNotNull()
    )
    latest_auc = F.max(F.struct("logged_at", "metric_value"))["metric_value"]
    return versions_df.join(
        auc_df.groupBy("run_id").agg(latest_auc.alias("auc_roc")), "run_id", "left"
    )


def get_production_auc(versions_df: DataFrame, run_metrics_df: DataFrame) -> DataFrame:
    """Return the baseline AUC for promotion and its ``source`` for each model name.

    Uses the highest Production version with a logged AUC, falling back to the metrics saved
    with the highest Production version.
    """
    in_production = F.col("stage") == "Production"

    def get_latest_auc(auc_col: str, source: str, is_eligible: Column) -> Column:
        entry = F.struct(
            "version_no",
            F.col(auc_col).alias("production_auc"),
            F.lit(source).alias("source"),
        )
        return F.max(F.when(is_eligible, entry))

    logged_auc = get_latest_auc(
        "auc_roc", "registry", in_production & F.isnotnull("auc_roc")
    )
    saved_auc = get_latest_auc("saved_auc", "saved_metrics", in_production)
    baseline = F.coalesce(
        logged_auc, F.when(saved_auc["production_auc"].isNotNull(), saved_auc)
    )
    return (
        with_run_auc(with_saved_metrics(versions_df), run_metrics_df)
        .groupBy("model_name")
        .agg(baseline.alias("found"))
        .select("model_name", "found.*")
        .fillna("none", "source")
    )


def with_promotions(
    versions_df: DataFrame, run_metrics_df: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Apply the promotion rule, adding both AUCs, ``is_candidate``, ``promoted`` and ``new_stage``.

    A model's latest version is a candidate while its stage is None or Staging. It is promoted if
    its AUC is within tolerance of the production AUC, and existing Production versions are then
    archived. If ``model_name`` is given, the stages of other models are unchanged.
    """
    stage = F.col("stage")
    is_candidate = is_latest_version() & stage.isin("None", "Staging")
    if model_name:
        is_candidate &= F.col("model_name") == model_name
    baselines_df = get_production_auc(versions_df, run_metrics_df).select(
        "model_name", "production_auc"
    )
    passes_auc_check = F.coalesce(
        is_within_auc_tolerance("auc_roc", "production_auc"), F.isnotnull("auc_roc")
    )
    is_superseded = F.max("promoted").over(Window.partitionBy("model_name")) & (
        stage == "Production"
    )
    new_stage = (
        F.when(F.col("promoted"), "Production")
        .when(is_superseded, "Archived")
        .otherwise(stage)
    )
    return (
        with_run_auc(versions_df, run_metrics_df)
        .join(baselines_df, "model_name")
        .withColumn("is_candidate", is_candidate)
        .withColumn("promoted", F.col("is_candidate") & passes_auc_check)
        .withColumn("new_stage", new_stage)
    )
