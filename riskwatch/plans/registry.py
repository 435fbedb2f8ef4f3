"""Model registry reports and candidate model promotion."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.functions.values import matches_ignore_case
from riskwatch.models.model import top_importances
from riskwatch.operators import registry as rules
from riskwatch.operators.features import available_columns
from riskwatch.schema import RATIO_COLUMN
from riskwatch.sources.registry import Registry
from riskwatch.sources.storage import Location, VersionedOutput, resolve_workspace
from riskwatch.sources.tables import read_table


def model_registry_listing(spark: SparkSession, source: str) -> DataFrame:
    """List every registered version with its stage, aliases, recorded AUC and tree count."""
    registry = Registry.read(spark, source)
    tree_counts_df = registry.model_trees.groupBy("version_id").count()
    versions_df = rules.with_run_auc(registry.model_versions, registry.run_metrics)
    return versions_df.join(tree_counts_df, "version_id", "left").select(
        "model_name",
        "version_no",
        "stage",
        F.array_sort("aliases").alias("aliases"),
        "auc_roc",
        F.coalesce("count", F.lit(0)).alias("tree_count"),
        rules.is_latest_version().alias("is_latest"),
    )


def production_auc_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Return each model's production AUC, the baseline for candidate promotion."""
    registry = Registry.read(spark, source)
    return rules.get_production_auc(registry.model_versions, registry.run_metrics)


def write_promotions(
    registry: Registry, output_dir: Location, model_name: str | None = None
) -> DataFrame:
    """Apply the promotion rule and write the updated registry and per-version ``decisions``."""
    evaluated_df = rules.with_promotions(
        registry.model_versions, registry.run_metrics, model_name
    )
    stored_columns = registry.model_versions.columns
    updated_df = evaluated_df.withColumn("stage", F.col("new_stage")).select(
        *stored_columns
    )
    replace(registry, model_versions=updated_df).write(output_dir)
    decisions_df = evaluated_df.select(
        "model_name",
        "version_no",
        "is_candidate",
        F.col("stage").alias("old_stage"),
        "new_stage",
        F.when(F.col("is_candidate"), F.col("auc_roc")).alias("candidate_auc"),
        "production_auc",
        "promoted",
    )
    return (output_dir / "decisions").write_table(decisions_df)


def promote_candidate_models(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    registry: str | None = None,
) -> DataFrame:
    """Promote candidates that pass the production AUC check and archive the replaced versions."""
    workspace = resolve_workspace(spark, output)
    current_registry = Registry.current(source, workspace, registry)
    with VersionedOutput(workspace / "registry").publish() as output_dir:
        return write_promotions(current_registry, output_dir).drop(
            "candidate_auc", "production_auc", "promoted"
        )


def model_artifact_checks(
    spark: SparkSession, source: str, registry: str | None = None
) -> DataFrame:
    """Check each version for target leakage, features missing from loans and missing metrics."""
    loan_columns = sorted(
        available_columns(read_table(spark, source, "loans")) | {RATIO_COLUMN}
    )
    versions_df = rules.with_saved_metrics(
        Registry.read(spark, registry or source).model_versions
    )
    violations = F.concat("leaked_features", "absent_features", "missing_metrics")
    return versions_df.select(
        "model_name",
        "version_no",
        F.size("features").alias("feature_count"),
        rules.leaked_features().alias("leaked_features"),
        F.filter(
            "features", lambda name: ~matches_ignore_case(name, *loan_columns)
        ).alias("absent_features"),
        "missing_metrics",
    ).withColumn("status", F.when(F.size(violations) == 0, "PASS").otherwise("FAIL"))


def top_feature_importances(
    spark: SparkSession, source: str, count: int = 20
) -> DataFrame:
    """Return the serving model's top features, ranked by mean split gain."""
    registry = Registry.read(spark, source)
    return top_importances(registry.trees_of(registry.serving_version()), count)
