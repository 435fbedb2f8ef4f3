"""Evaluate the performance and fairness of registered models on matured loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.decisions import predicts_default
from riskwatch.functions.metrics import (
    CONFUSION_COUNTS,
    RATES,
    is_within_auc_tolerance,
    sigmoid,
    softplus,
)
from riskwatch.functions.values import category, truncate_to_month, parse_date
from riskwatch.operators.evaluation import estimate_auc, compute_performance_metrics
from riskwatch.operators.features import build_training_table
from riskwatch.operators.joins import with_group_totals
from riskwatch.session import create_small_dataframe
from riskwatch.sources.registry import Registry, serving_model
from riskwatch.sources.tables import read_table

AUDITED_ATTRIBUTES = ("gender", "occupation_type", "res_province")


def _read_labelled_loans(
    spark: SparkSession, source: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    training_df = build_training_table(read_table(spark, source, "loans"), extra_cols)
    return training_df.withColumnRenamed("target", "label")


def _score_labelled_loans(
    spark: SparkSession, source: str, registry: str | None, extra_col: str
) -> DataFrame:
    return serving_model(spark, registry or source).score(
        _read_labelled_loans(spark, source, [extra_col])
    )


def boosting_round_curve(
    spark: SparkSession, source: str, every: int = 25, registry: str | None = None
) -> DataFrame:
    """Compute the serving model's AUC and log loss by number of boosting rounds."""
    model = serving_model(spark, registry or source)
    rounds = sorted({n for n in model.rounds if n % every == 0} | {model.rounds[-1]})
    staged_scores_df = (
        model.with_margins(_read_labelled_loans(spark, source), rounds)
        .select("label", F.posexplode("margins").alias("stage", "margin"))
        .withColumn("score", sigmoid("margin"))
    )
    loss = softplus(F.expr("if(label = 1, -margin, margin)"))
    records = ({"stage": stage, "rounds": n} for stage, n in enumerate(rounds))
    return (
        create_small_dataframe(spark, records, {"stage": "int", "rounds": "int"})
        .join(
            compute_performance_metrics(staged_scores_df, ["stage"], {"loss": loss}),
            "stage",
            "left",
        )
        .select(
            "rounds",
            "row_count",
            "auc_roc",
            F.expr("loss / row_count").alias("log_loss"),
        )
        .fillna(0, "row_count")
    )


def champion_challenger_comparison(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Evaluate the serving model and the latest version side by side on the same loans."""
    model_registry = Registry.read(spark, registry or source)
    versions = {
        "serving": model_registry.serving_version(),
        "challenger": model_registry.newest_version(),
    }
    loans_df = _read_labelled_loans(spark, source)
    for role, version in versions.items():
        loans_df = model_registry.load(version).score(loans_df, role)
    scored_df = loans_df.withColumn(
        "disputed", predicts_default("serving") != predicts_default("challenger")
    ).unpivot(["label", "disputed"], list(versions), "model_role", "score")
    exclusively_flagged = (F.col("disputed") & predicts_default("score")).cast("int")
    metrics_df = compute_performance_metrics(
        scored_df, ["model_role"], {"flagged_only_here": exclusively_flagged}
    )

    records = (
        {"model_role": role, "version_no": v.version_no} for role, v in versions.items()
    )
    metric_cols = [*RATES, *CONFUSION_COUNTS, "flagged_only_here"]
    # The unpartitioned window covers only two rows, one per model role.
    serving_auc = F.expr("max(if(model_role = 'serving', auc_roc, NULL)) OVER ()")
    return (
        create_small_dataframe(
            spark, records, {"model_role": "string", "version_no": "int"}
        )
        .join(
            metrics_df.select("model_role", "auc_roc", *metric_cols),
            "model_role",
            "left",
        )
        .fillna(0, metric_cols)
        .withColumn(
            "holds_up",
            F.coalesce(is_within_auc_tolerance("auc_roc", serving_auc), F.lit(False)),
        )
    )


def fairness_audit(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Compare approval rates, error rates and AUC across genders, occupations and provinces."""
    scored_df = _score_labelled_loans(spark, source, registry, "res_province")
    unpivoted_df = scored_df.withColumns(
        {name: category(name) for name in AUDITED_ATTRIBUTES}
    ).unpivot(["score", "label"], list(AUDITED_ATTRIBUTES), "attribute", "group_value")
    approved = (F.col("score") < policy.REVIEW_THRESHOLD).cast("int")
    group_metrics_df = compute_performance_metrics(
        unpivoted_df, ["attribute", "group_value"], {"approved": approved}
    )
    total_exprs = {"all_approved": F.sum("approved"), "all_rows": F.sum("row_count")}
    return with_group_totals(group_metrics_df, ["attribute"], total_exprs).selectExpr(
        "attribute",
        "group_value",
        "row_count AS loan_count",
        "default_rate",
        "approved / row_count AS approval_rate",
        "try_divide(approved / row_count, all_approved / all_rows) AS approval_ratio",
        "try_divide(true_positive, default_count) AS true_positive_rate",
        "try_divide(false_positive, row_count - default_count) AS false_positive_rate",
        "auc_roc",
    )


def branch_model_performance(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Compare actual and expected defaults per branch and flag low serving-model AUC."""
    scored_df = _score_labelled_loans(spark, source, registry, "branch_name")
    has_low_auc = (F.col("row_count") >= policy.MIN_RELIABLE_ROWS) & (
        F.col("auc_roc") < policy.METRIC_FLOORS["auc_roc"]
    )
    return compute_performance_metrics(
        scored_df, ["branch_name"], {"expected_defaults": F.col("score")}
    ).select(
        "branch_name",
        F.col("row_count").alias("loan_count"),
        F.col("default_count").alias("actual_defaults"),
        "expected_defaults",
        F.try_divide("default_count", "expected_defaults").alias("actual_to_expected"),
        "auc_roc",
        F.coalesce(has_low_auc, F.lit(False)).alias("weak"),
    )


def approx_model_auc(
    spark: SparkSession,
    source: str,
    max_error: float = 0.005,
    registry: str | None = None,
) -> DataFrame:
    """Estimate the serving model's AUC per origination month without ranking the loans."""
    month = truncate_to_month(parse_date("loan_origination_date"))
    scored_df = _score_labelled_loans(spark, source, registry, "loan_origination_date")
    estimates_df = estimate_auc(
        scored_df.withColumn("origination_month", month),
        ["origination_month"],
        max_error,
    )
    return estimates_df.withColumnsRenamed(
        {"row_count": "loan_count", "auc_roc": "auc_estimate"}
    )
