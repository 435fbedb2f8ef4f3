"""Exact per-group classification metrics for rows with a ``score`` and a 0/1 ``label``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.decisions import predicts_default
from riskwatch.functions.metrics import classification_rates
from riskwatch.functions.values import total
from riskwatch.operators.joins import prepare_lookup_table, null_safe_join
from riskwatch.operators.ordering import with_running_totals
from riskwatch.session import materialize

AUC_NUM_BINS = 4096


def _class_counts() -> list[Column]:
    return [
        F.sum("label").alias("positives"),
        F.sum(1 - F.col("label")).alias("negatives"),
    ]


def _pair_fraction(pairs: Column) -> Column:
    return F.try_divide(
        F.sum(pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _auc() -> Column:
    """Aggregate cumulative counts by score into AUC: concordant pairs count 1 and ties 0.5."""
    return _pair_fraction(F.expr("negatives * (positives_through - positives / 2)"))


def confusion_counts(
    predicted_positive: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Return the four confusion matrix aggregates, weighting each row by its class counts."""
    return [
        total(F.when(~predicted_positive, negatives)).alias("true_negative"),
        total(F.when(predicted_positive, negatives)).alias("false_positive"),
        total(F.when(~predicted_positive, positives)).alias("false_negative"),
        total(F.when(predicted_positive, positives)).alias("true_positive"),
    ]


def cumulative_counts_by_score(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per score, with running totals by descending score."""
    extra_aggs = [F.sum(expr).alias(name) for name, expr in (sums or {}).items()]
    counts = scored.groupBy(*group_cols, "score").agg(*_class_counts(), *extra_aggs)
    count_cols = {name: F.col(name) for name in ("positives", "negatives")}
    return with_running_totals(counts, group_cols, [F.desc("score")], count_cols)


def compute_performance_metrics(
    scored: DataFrame,
    group_cols: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute row and default counts, AUC, and confusion counts and rates per group.

    Confusion counts and rates use the default threshold. ``sums`` maps output names to additional
    expressions to sum in the same pass.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    row_count = total(positives + negatives)
    return (
        cumulative_counts_by_score(scored, group_cols, sums)
        .groupBy(*group_cols)
        .agg(
            row_count.alias("row_count"),
            total(positives).alias("default_count"),
            F.try_divide(F.sum(positives), row_count).alias("default_rate"),
            _auc().alias("auc_roc"),
            *confusion_counts(predicts_default("score"), positives, negatives),
            *[total(name).alias(name) for name in sums or ()],
        )
        .withColumns(classification_rates())
    )


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float] = policy.CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts and rates at each threshold in a single pass."""
    label = F.col("label")
    per_threshold = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            *confusion_counts(predicts_default("score", threshold), label, 1 - label),
        )
        for threshold in thresholds
    ]
    return (
        scored.agg(F.array(*per_threshold).alias("sweep"))
        .select(F.inline("sweep"))
        .withColumns(classification_rates())
        .withColumn("selected", F.col("threshold") == policy.DEFAULT_THRESHOLD)
        .drop("accuracy")
    )


def estimate_auc(
    scored: DataFrame, group_cols: Sequence[str], max_error: float
) -> DataFrame:
    """Estimate AUC within ``max_error`` per group, along with row and default counts.

    Scores must be in [0, 1]. They are counted in fixed-width bins, so only bin counts are shuffled.
    Pairs within a bin count as ties, which bounds the error. Groups whose error bound exceeds
    ``max_error`` fall back to the exact AUC.
    """
    bins = scored.groupBy(
        *group_cols, F.floor(F.col("score") * AUC_NUM_BINS).alias("cell")
    ).agg(*_class_counts(), (F.min("score") < F.max("score")).alias("mixed"))
    running_window = Window.partitionBy(*group_cols).orderBy(F.desc("cell"))
    error_bound = _pair_fraction(F.expr("if(mixed, positives / 2 * negatives, 0)"))
    estimates = materialize(
        bins.withColumn("positives_through", F.sum("positives").over(running_window))
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(positives + negatives)").alias("row_count"),
            F.sum("positives").alias("default_count"),
            _auc().alias("auc_roc"),
            F.coalesce(error_bound > max_error, F.lit(False)).alias("too_coarse"),
        )
    )
    within_tolerance = estimates.filter("NOT too_coarse").drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse").select(*group_cols)
    if fallback_groups.isEmpty():
        return within_tolerance
    exact = compute_performance_metrics(
        null_safe_join(
            scored, prepare_lookup_table(fallback_groups), group_cols, "left_semi"
        ),
        group_cols,
    )
    return within_tolerance.union(exact.select(*within_tolerance.columns))
