"""Tests for distributed order statistics against brute-force references on skewed data."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskwatch.operators import selection
from riskwatch.operators.evaluation import estimate_auc, compute_performance_metrics
from riskwatch.operators.ordering import with_row_number, with_running_totals
from riskwatch.operators.quantiles import (
    describe,
    cumulative_distribution,
    quantile,
    value_counts,
)
from tests.builders import collect_by_key, pairwise_auc

QUANTILE_LEVELS = [0, 0.1, 0.3, 0.5, 0.7, 0.95, 1]


def skewed_groups():
    rng = np.random.default_rng(3)
    return {
        "hot": [*rng.normal(0, 50, 600).round(1).tolist(), *[7.0] * 400],
        None: [-0.0, 0.0, 2.5],
        "single": [4.0],
        "constant": [0.1] * 7,
    }


def test_running_totals_restart_in_each_group(spark, either_path):
    rows = [
        (group, i, i % 5)
        for group in ("hot", None, "b")
        for i in range(300 if group else 9)
    ]
    df = spark.createDataFrame(rows, "g string, at int, n int")
    totals = with_running_totals(df, ["g"], [F.desc("at")], {"n": F.col("n")}).collect()
    assert len(totals) == len(rows)
    for row in totals:
        assert row.n_through == sum(n for g, i, n in rows if g == row.g and i >= row.at)
        assert row.n_total == sum(n for g, _, n in rows if g == row.g)


def test_ties_get_unique_row_numbers_and_span_partitions(spark, as_if_large):
    df = spark.range(0, 900, numPartitions=8).selectExpr("if(id % 9 = 0, id, -1) AS v")
    rows = (
        with_row_number(df, ["v"], "place")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.place for row in rows) == list(range(1, 901))
    assert [row.v for row in sorted(rows, key=lambda r: r.place)] == sorted(
        r.v for r in rows
    )
    assert len({row.task for row in rows if row.v == -1}) >= 3


def test_grouped_quantiles_and_stddev_match_numpy(spark, either_path):
    groups = skewed_groups()
    rows = [(g, value) for g, values in groups.items() for value in [*values, None]]
    counts_df = value_counts(
        spark.createDataFrame(rows, "g string, value double"), ["g"]
    )
    agg_exprs = [
        F.array(*map(quantile, QUANTILE_LEVELS)).alias("quantiles"),
        describe()["std"].alias("std"),
    ]
    actual = collect_by_key(
        cumulative_distribution(counts_df, ["g"]).groupBy("g").agg(*agg_exprs), "g"
    )
    for group, values in groups.items():
        assert actual[group].quantiles == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS).tolist()
        )
    assert actual["hot"].std == pytest.approx(np.std(groups["hot"], ddof=1))
    assert (actual["single"].std, actual["constant"].std) == (None, 0.0)


def test_quantile_at_integer_rank_has_no_rounding_error(spark):
    df = spark.range(91).selectExpr("0 AS series", "double(id) AS value")
    assert 90 * 0.7 != 63
    assert selection.exact_quantiles(df, [0.7]) == {0: [63.0]}
    assert (
        cumulative_distribution(value_counts(df, []), []).agg(quantile(0.7)).first()[0]
        == 63.0
    )


def test_exact_quantiles_refines_dense_bucket(spark, monkeypatch):
    monkeypatch.setattr(selection, "BUCKET_BUDGET", 40)
    clustered_values = (1e6 + np.random.default_rng(5).random(2000) ** 3).tolist()
    series = [clustered_values, *skewed_groups().values(), [None]]
    rows = [
        (series_id, value)
        for series_id, values in enumerate(series)
        for value in values
    ]
    actual = selection.exact_quantiles(
        spark.createDataFrame(rows, "series int, value double"), QUANTILE_LEVELS
    )
    assert sorted(actual) == list(range(len(series) - 1))
    for series_id, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.quantile(series[series_id], QUANTILE_LEVELS).tolist(), rel=1e-13
        )


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.one_of(st.floats(-1e300, 1e300), st.sampled_from([math.nan, math.inf, None]))
    )
)
def test_exact_median_matches_numpy_for_arbitrary_doubles(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double").coalesce(1)
    actual = selection.exact_quantiles(selection.unpivot_to_series(df, ["x"]), [0.5])
    finite = [value for value in values if value is not None and math.isfinite(value)]
    assert actual == (
        {0: [pytest.approx(np.median(finite), rel=1e-12)]} if finite else {}
    )


def scored_groups():
    rng = np.random.default_rng(8)
    uniform = [(round(s, 2), int(rng.random() < s)) for s in rng.random(700).tolist()]
    clustered = [(0.5 + step * 1e-9, int(step > 40)) for step in range(60)]
    return {
        "spread": uniform,
        "crowded": clustered,
        None: [(0.35, 1), (0.35, 0)],
        "one": [(0.1, 0)],
    }


def scored_table(spark):
    rows = [
        (g, *row) for g, scored_rows in scored_groups().items() for row in scored_rows
    ]
    return spark.createDataFrame(rows, "g string, score double, label int")


def test_auc_and_confusion_matrix_match_brute_force(spark, either_path):
    actual = collect_by_key(
        compute_performance_metrics(scored_table(spark), ["g"]), "g"
    )
    for group, scored_rows in scored_groups().items():
        row = actual[group]
        assert row.auc_roc == pytest.approx(pairwise_auc(scored_rows))
        expected_counts = [
            sum(
                label == y_true and (score >= 0.35) == y_pred
                for score, label in scored_rows
            )
            for y_true, y_pred in itertools.product((0, 1), (False, True))
        ]
        assert [row.true_negative, row.false_positive] == expected_counts[:2]
        assert [row.false_negative, row.true_positive] == expected_counts[2:]
    assert (actual["one"].precision, actual["one"].f1, actual["one"].accuracy) == (
        0.0,
        0.0,
        1.0,
    )


def test_approx_auc_meets_error_bound_when_scores_cluster_in_one_bin(spark):
    actual = collect_by_key(
        estimate_auc(scored_table(spark), ["g"], 0.005), "g", "auc_roc"
    )
    assert actual == {
        g: pytest.approx(pairwise_auc(s), abs=0.005) for g, s in scored_groups().items()
    }
