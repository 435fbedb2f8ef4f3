"""Compare model versions that scored different applicants on the same days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.functions.metrics import is_within_auc_tolerance
from riskwatch.operators.evaluation import cumulative_counts_by_score
from riskwatch.operators.joins import prepare_lookup_table
from riskwatch.session import materialize

_PAIR_KEYS = ["incumbent", "successor"]
_SIDE_KEYS = [*_PAIR_KEYS, "model_version"]


def compare_concurrent_versions(
    scored: DataFrame, prediction_log: DataFrame
) -> DataFrame:
    """Compare AUC for each pair of versions over the days when both have ``scored`` predictions.

    The incumbent is the version seen first in ``prediction_log``, with ties broken by name. The
    standard error of the difference uses DeLong's method for independent samples; it is null unless
    each version has at least two predictions per class.
    """
    day = F.to_date("prediction_timestamp").alias("day")
    versioned = scored.filter(F.isnotnull("model_version"))
    df = materialize(versioned.select("model_version", day, "score", "label"))
    overlap = materialize(_overlapping_days(df, prediction_log))
    version_days = overlap.withColumn("model_version", F.explode(F.array(*_PAIR_KEYS)))
    metrics = _auc_with_variance(
        df.join(prepare_lookup_table(version_days), ["model_version", "day"])
    )

    def get_metric(role: str, metric: str) -> Column:
        return F.max(F.when(F.col("model_version") == F.col(role), F.col(metric)))

    old_auc, new_auc = (get_metric(role, "auc") for role in _PAIR_KEYS)
    comparison = metrics.groupBy(*_PAIR_KEYS).agg(
        *[
            get_metric(role, name).alias(f"{role}_{name}")
            for name in ("rows", "auc")
            for role in _PAIR_KEYS
        ],
        (new_auc - old_auc).alias("auc_difference"),
        F.sqrt(
            get_metric("incumbent", "variance") + get_metric("successor", "variance")
        ).alias("standard_error"),
        F.coalesce(is_within_auc_tolerance(new_auc, old_auc), F.lit(False)).alias(
            "holds_up"
        ),
    )
    return (
        overlap.groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("shared_days"))
        .join(comparison, _PAIR_KEYS)
    )


def _overlapping_days(df: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Return each version pair's shared days, deduplicating by version and day before joining."""
    sort_key = F.struct(F.min("prediction_timestamp").alias("since"), "model_version")
    ranks = prediction_log.groupBy("model_version").agg(sort_key.alias("rank"))
    active_days = (
        df.select("model_version", "day").distinct().join(ranks, "model_version")
    )
    older = active_days.toDF("incumbent", "day", "incumbent_rank")
    newer = active_days.toDF("successor", "day", "successor_rank")
    return (
        older.join(newer, "day")
        .filter("incumbent_rank < successor_rank")
        .select(*_PAIR_KEYS, "day")
    )


def _auc_with_variance(df: DataFrame) -> DataFrame:
    """Compute the AUC and its DeLong variance for each version in each pair.

    A row's placement value is the fraction of the other class that scores lower, with ties
    counted as half.
    """

    def compute_placement_stats(
        class_col: str, other_col: str
    ) -> tuple[Column, Column]:
        lower_count = F.expr(
            f"{other_col}_total - {other_col}_through + {other_col} / 2"
        )
        placement = F.try_divide(lower_count, f"{other_col}_total")
        count = F.sum(class_col)
        mean = F.try_divide(F.sum(F.col(class_col) * placement), count)
        variance = F.try_divide(F.sum(F.col(class_col) * placement**2), count) - mean**2
        return mean, F.try_divide(F.abs(variance), count - 1)

    auc, pos_variance = compute_placement_stats("positives", "negatives")
    _, neg_variance = compute_placement_stats("negatives", "positives")
    return (
        cumulative_counts_by_score(df, _SIDE_KEYS)
        .groupBy(*_SIDE_KEYS)
        .agg(
            F.expr("sum(positives + negatives)").alias("rows"),
            auc.alias("auc"),
            (pos_variance + neg_variance).alias("variance"),
        )
    )
