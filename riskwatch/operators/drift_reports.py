"""Drift and data quality reports comparing two ungrouped cohorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.metrics import psi_status, psi_term
from riskwatch.functions.sketches import approx_quantiles
from riskwatch.functions.values import alias_columns, round_columns, total
from riskwatch.operators.drift import (
    DECILES,
    SIDES,
    Cohorts,
    bin_number,
    binned_cells,
    edge_table,
    jensen_shannon,
    explode_features,
    psi,
    reference_edges,
    with_feature_names,
    with_shares,
)
from riskwatch.operators.quantiles import describe
from riskwatch.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskwatch.session import materialize

_QUANTILE_LEVELS = {"p50": 0.5, "p95": 0.95}


def _join_all_features(
    features: Sequence[str], cohorts: Cohorts, *metric_dfs: DataFrame
) -> DataFrame:
    """Return ``current_rows`` and the metrics for every feature, including those with no values."""
    report = explode_features(cohorts.sizes, features)
    for metric_df in metric_dfs:
        report = report.join(metric_df, "feature", "left")
    return report


def _status(cohorts: Cohorts) -> Column:
    missing_status = F.when(F.col("feature").isin(cohorts.absent), "MISSING_FEATURE")
    return missing_status.otherwise(psi_status("psi", "current_rows")).alias("status")


def _most_frequent(value_col: str, side: str) -> Column:
    """Aggregate to the cohort's most frequent non-null value, taking the smallest on ties."""
    sort_key = F.struct(-F.col(side), value_col)
    return F.min(F.when((F.col(side) > 0) & F.isnotnull(value_col), sort_key))[
        value_col
    ]


def _value_counts() -> list[Column]:
    return [F.sum(side).alias(f"{side}_count") for side in SIDES]


def _cdf_difference(count_template: str = "{0}_through") -> Column:
    """Return the absolute difference between the cohorts' CDFs at each value of a distribution."""
    reference, current = (
        f"try_divide({count_template.format(side)}, {side}_total)" for side in SIDES
    )
    return F.expr(f"abs({reference} - {current})")


def numeric_report(cohorts: Cohorts) -> DataFrame:
    """Report each numeric feature's PSI, with both cohorts' mean, median and 95th percentile."""
    quantiles = cohorts.quantiles([*_QUANTILE_LEVELS.values(), *DECILES])
    deciles = {
        i: values[len(_QUANTILE_LEVELS) :]
        for i, values in quantiles["reference"].items()
    }
    cells = (
        cohorts.numbers.join(edge_table(cohorts.rows.sparkSession, deciles), "series")
        .groupBy("series", bin_number().alias("cell"))
        .agg(
            *[F.sum(side).alias(side) for side in SIDES],
            *[
                F.sum(F.col(side) * F.col("value")).alias(f"{side}_sum")
                for side in SIDES
            ],
        )
    )
    metrics = {
        f"{side}_mean": F.try_divide(F.sum(f"{side}_sum"), F.sum(side))
        for side in SIDES
    }
    metrics["mean_difference"] = metrics["current_mean"] - metrics["reference_mean"]
    for i, level in enumerate(_QUANTILE_LEVELS):
        for side, values in quantiles.items():
            by_series = [
                values[n][i] if n in values else None
                for n in range(len(NUMERIC_FEATURES))
            ]
            metrics[f"{side}_{level}"] = F.get(F.lit(by_series), "series").cast(
                "double"
            )
    metrics["psi"] = psi()
    metrics_df = (
        with_shares(cells, ["series"]).groupBy("series").agg(*alias_columns(metrics))
    )
    return (
        _join_all_features(NUMERIC_FEATURES, cohorts, with_feature_names(metrics_df))
        .select("feature", _status(cohorts), *metrics)
        .withColumns(round_columns(*metrics))
    )


def categorical_report(cohorts: Cohorts) -> DataFrame:
    """Report each categorical feature's PSI, most frequent categories and unseen categories."""
    unseen = F.sort_array(
        F.collect_list(F.when(F.col("reference") == 0, F.col("cell")))
    )
    metrics = {f"{side}_top_category": _most_frequent("cell", side) for side in SIDES}
    metrics |= {
        "unseen_categories_in_current": F.array_join(unseen, ", "),
        "psi": psi(),
    }
    shares = with_shares(cohorts.category_cells, ["feature"])
    metrics_df = shares.groupBy("feature").agg(*alias_columns(metrics))
    return (
        _join_all_features(CATEGORICAL_FEATURES, cohorts, metrics_df)
        .select("feature", _status(cohorts), *metrics)
        .withColumns(round_columns("psi"))
        .fillna("", "unseen_categories_in_current")
    )


def bin_detail(cohorts: Cohorts) -> DataFrame:
    """Report the PSI contribution of every numeric feature bin, including empty bins."""
    edges = edge_table(cohorts.rows.sparkSession, cohorts.deciles())
    bins = (
        with_feature_names(edges)
        .withColumn("bin_no", F.expr("explode(sequence(1, array_size(edges) - 1))"))
        .withColumn("cell", F.col("bin_no").cast("string"))
    )
    bin_counts = bins.join(
        binned_cells(cohorts.numbers, edges), ["feature", "cell"], "left"
    )
    return with_shares(bin_counts.fillna(0, list(SIDES)), ["feature"]).select(
        "feature",
        "bin_no",
        F.expr("edges[bin_no - 1]").alias("lower_edge"),
        F.expr("edges[bin_no]").alias("upper_edge"),
        *[F.col(side).alias(f"{side}_count") for side in SIDES],
        "reference_share",
        "current_share",
        psi_term("reference_share", "current_share").alias("contribution"),
    )


def ks_report(cohorts: Cohorts) -> DataFrame:
    """Report each numeric feature's two-sample Kolmogorov-Smirnov statistic."""
    statistics = cohorts.distributions.groupBy("series").agg(
        *_value_counts(), F.max(_cdf_difference()).alias("ks_statistic")
    )
    report = _join_all_features(
        NUMERIC_FEATURES, cohorts, with_feature_names(statistics)
    ).drop("current_rows")
    return report.fillna(0, ["reference_count", "current_count"])


def chi_square_report(cohorts: Cohorts) -> DataFrame:
    """Report each categorical feature's chi-square statistic against the reference shares."""
    in_reference = F.col("reference") > 0
    observed = F.col("current")
    expected = F.col("reference_share") * F.col("current_total")
    both_non_empty = (F.max("reference_total") > 0) & (F.max("current_total") > 0)
    statistics = (
        with_shares(cohorts.category_cells, ["feature"])
        .groupBy("feature")
        .agg(
            F.sum(F.try_divide((observed - expected) ** 2, expected)).alias(
                "chi_square"
            ),
            F.when(both_non_empty, F.count_if(in_reference) - 1).alias(
                "degrees_of_freedom"
            ),
            F.sum(F.when(~in_reference, observed)).alias("unseen_rows"),
        )
    )
    report = _join_all_features(CATEGORICAL_FEATURES, cohorts, statistics).drop(
        "current_rows"
    )
    return report.fillna(0, "unseen_rows")


def dataset_report(cohorts: Cohorts) -> DataFrame:
    """Report per-feature Wasserstein and Jensen-Shannon distances, and flag dataset drift."""
    # Summation by parts gives the area between the two CDFs without needing lag or lead.
    area = F.sum(
        F.col("value") * (_cdf_difference("{0}_through - {0}") - _cdf_difference())
    )
    wasserstein = F.try_divide(F.abs(area), describe("reference")["std"])
    numeric = materialize(
        cohorts.distributions.groupBy("series").agg(
            wasserstein.alias("wasserstein"), reference_edges().alias("edges")
        )
    )
    # The broadcast and the unpartitioned window below each handle only one row per feature.
    cells = binned_cells(cohorts.distributions, F.broadcast(numeric))
    js_distances = (
        with_shares(cells.unionByName(cohorts.category_cells), ["feature"])
        .groupBy("feature")
        .agg(jensen_shannon().alias("jensen_shannon"))
    )
    distance = F.greatest("wasserstein", "jensen_shannon", F.lit(0.0))
    return (
        _join_all_features(FEATURES, cohorts, with_feature_names(numeric), js_distances)
        .select("feature", "wasserstein", "jensen_shannon")
        .withColumn("drifted", distance >= policy.DRIFT_DISTANCE)
        .withColumn("drifted_share", F.expr("avg(int(drifted)) OVER ()"))
        .withColumn(
            "dataset_drift", F.col("drifted_share") >= policy.DATASET_DRIFT_SHARE
        )
    )


def _profile(counts: DataFrame, key: str, mode_col: str) -> DataFrame:
    """Summarize value counts per key and cohort, adding descriptive statistics if numeric."""
    profiles = []
    for side in SIDES:
        frequency = F.when((F.col(side) > 0) & F.isnotnull("value"), F.col(side))
        metrics = {
            "cohort": F.lit(side),
            "value_count": total(frequency),
            "distinct_count": F.count(frequency),
            mode_col: _most_frequent("value", side),
            "top_count": F.max(frequency),
        }
        profiles.append(
            F.struct(
                *alias_columns(metrics | (describe(side) if key == "series" else {}))
            )
        )
    return (
        counts.groupBy(key)
        .agg(F.array(*profiles).alias("sides"))
        .select(key, F.inline("sides"))
    )


def quality_report(cohorts: Cohorts) -> DataFrame:
    """Profile every feature in each cohort: counts, descriptive statistics and mode."""
    numeric = with_feature_names(
        _profile(cohorts.distributions, "series", "top_number")
    )
    categorical = _profile(cohorts.categories, "feature", "top_category")
    sizes = cohorts.rows.agg(*[total(side).alias(side) for side in SIDES])
    return (
        explode_features(sizes.unpivot([], None, "cohort", "cohort_rows"), FEATURES)
        .join(
            numeric.unionByName(categorical, allowMissingColumns=True),
            ["cohort", "feature"],
            "left",
        )
        .fillna(0, ["value_count", "distinct_count"])
        .selectExpr(
            *(
                "cohort",
                "feature",
                "value_count",
                "cohort_rows - value_count AS missing_count",
            ),
            *(
                "distinct_count",
                "mean",
                "std",
                "minimum",
                "p25",
                "p50",
                "p75",
                "maximum",
            ),
            *("top_number", "top_category", "top_count"),
        )
    )


def sketched_numeric_report(cohorts: Cohorts, rank_error: float) -> DataFrame:
    """Report numeric PSI in exactly two scans, estimating inner deciles within ``rank_error``."""
    inner_deciles = approx_quantiles(F.col("value"), DECILES[1:-1], rank_error)
    deciles = F.concat(F.array(F.min("value")), inner_deciles, F.array(F.max("value")))
    by_series = (
        cohorts.numbers.filter("reference = 1").groupBy("series").agg(deciles).collect()
    )
    edges = edge_table(cohorts.rows.sparkSession, dict(by_series))
    shares = with_shares(binned_cells(cohorts.numbers, edges), ["feature"])
    psi_df = shares.groupBy("feature").agg(*_value_counts(), psi().alias("psi"))
    return (
        _join_all_features(NUMERIC_FEATURES, cohorts, with_feature_names(edges), psi_df)
        .fillna(0, ["reference_count", "current_count"])
        .select(
            "feature",
            "reference_count",
            "current_count",
            "deciles",
            "psi",
            _status(cohorts),
        )
    )
