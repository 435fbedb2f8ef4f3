"""Tests for drift metric edge cases and approximation error bounds."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwatch.catalog import JOBS
from riskwatch.errors import EmptyInputError
from riskwatch.functions.metrics import psi_status
from riskwatch.operators.drift import Cohorts
from riskwatch.operators.drift_reports import dataset_report, sketched_numeric_report
from riskwatch.plans import monitoring
from riskwatch.reference_sql import load_statements
from tests.builders import (
    drop_column,
    finished_runs,
    collect_by_key,
    make_loan,
    make_prediction,
    random_loans,
)
from tests.comparison import assert_same_rows, run_sql


def histogram_psi(reference, current, bin_edges):
    counts = [
        np.histogram(cohort, np.unique(bin_edges))[0] for cohort in (reference, current)
    ]
    reference_freq, current_freq = (
        np.where(n > 0, n / max(n.sum(), 1), 0.0001) for n in counts
    )
    return (
        (current_freq - reference_freq) * np.log(current_freq / reference_freq)
    ).sum()


def assert_rank_error(values, estimate, quantile_level, relative_error):
    assert estimate in values
    assert (values < estimate).sum() - 1 <= (quantile_level + relative_error) * len(
        values
    )
    assert (values <= estimate).sum() + 1 >= (quantile_level - relative_error) * len(
        values
    )


def test_psi_status_at_threshold_boundaries(spark):
    cases = {
        (None, 5): "INSUFFICIENT_DATA",
        (0.5, 29): "TOO_FEW_ROWS_FOR_RELIABLE_DRIFT",
        (0.09999, 30): "STABLE",
        (0.10, 30): "MODERATE_SHIFT",
        (0.25, 30): "SIGNIFICANT_SHIFT",
    }
    df = spark.createDataFrame(list(cases), "psi double, n int")
    status_df = df.select("*", psi_status("psi", "n"))
    assert {row[:2]: row[2] for row in status_df.collect()} == cases


def test_numeric_drift_of_constant_missing_and_out_of_range_features(spark, source):
    loans = random_loans(200)
    log = [make_prediction(str(i), age=99, interest_rate=math.nan) for i in range(30)]
    report = collect_by_key(
        monitoring.numeric_drift_report(spark, source(loans=loans, prediction_log=log)),
        "feature",
    )
    ages = [row["age"] for row in loans]
    expected_psi = histogram_psi(ages, [99], np.quantile(ages, np.arange(11) / 10))
    assert (report["age"].psi, report["age"].status) == (
        round(expected_psi, 4),
        "SIGNIFICANT_SHIFT",
    )
    assert (report["bureau_score"].psi, report["bureau_score"].current_p95) == (
        None,
        700,
    )
    rate = report["interest_rate"]
    assert (rate.status, rate.current_mean, rate.current_p50) == (
        "INSUFFICIENT_DATA",
        None,
        None,
    )


def test_identical_distributions_have_zero_distance(spark):
    df = spark.range(300).selectExpr(
        "id * 0.1d AS age", "0.1d AS total_income", "string(id % 3) gender"
    )
    report = collect_by_key(dataset_report(Cohorts(df, df.union(df))), "feature")
    assert tuple(report["age"])[1:] == (0.0, 0.0, False, 0.0, False)
    assert tuple(report["gender"])[1:3] == (None, 0.0)
    assert tuple(report["total_income"])[1:3] == (None, None)


@pytest.mark.parametrize("empty", ["loans", "prediction_log"])
@pytest.mark.parametrize(
    "name",
    ["categorical_drift_report", "chi_square_drift", "data_quality_report", "ks_drift"],
)
def test_report_includes_every_feature_when_one_cohort_is_empty(
    spark, source, name, empty
):
    tables = source(
        **{"loans": [make_loan()], "prediction_log": [make_prediction("p")], empty: []}
    )
    assert_same_rows(
        JOBS[name](spark, tables).toArrow(), run_sql(load_statements()[name], tables)
    )


def test_monitoring_flags_missing_features_and_writes_four_reports(
    spark, source, output
):
    log = [
        make_prediction("a", 0.25),
        make_prediction("b", math.nan, label_status=None, actual_target=1),
    ]
    tables = source(loans=random_loans(50), prediction_log=log)
    drop_column(tables, "prediction_log", "gender")
    drop_column(tables, "loans", "total_income")
    summary = monitoring.monitor_predictions(spark, tables, output).first()
    assert summary[1:] == (
        50,
        2,
        0.25,
        0.25,
        0.5,
        0.5,
        0,
        0,
        monitoring.TOO_FEW_ROWS_NOTE,
    )

    (run_dir,) = finished_runs(output / "monitoring")
    reports = {
        p.name: spark.read.csv(str(p), header=True)
        for p in run_dir.iterdir()
        if p.is_dir()
    }
    assert sorted(reports) == [
        "categorical_drift",
        "decisions",
        "numeric_drift",
        "summary",
    ]
    rows = reports["numeric_drift"].collect() + reports["categorical_drift"].collect()
    missing_features = {row.feature for row in rows if row.status == "MISSING_FEATURE"}
    assert missing_features == {"gender", "total_income", "loan_to_income_ratio"}


def test_monitoring_raises_on_empty_log(spark, source):
    with pytest.raises(EmptyInputError, match="prediction_log"):
        monitoring.monitor_predictions(
            spark, source(loans=[make_loan()], prediction_log=[])
        )


def test_drift_placeholder_reports_missing_table_or_column(spark, source, output):
    tables = source(loans=[make_loan()])
    assert monitoring.data_drift_report(spark, tables, output).isEmpty()
    drop_column(
        source(prediction_log=[make_prediction("p")]), "prediction_log", "channel"
    )
    assert monitoring.data_drift_report(spark, tables, output).isEmpty()
    first_message, second_message = (
        json.loads((run_dir / "placeholder.json").read_text())["message"]
        for run_dir in finished_runs(output / "data_drift")
    )
    assert "prediction_log" in first_message and "channel" in second_message


def test_approx_deciles_meet_error_bound_and_psi_matches_histogram(spark):
    reference_df = spark.range(0, 150_000, numPartitions=6).select(
        F.exp(F.randn(1)).alias("age")
    )
    current_df = spark.range(2000).select(F.exp(F.randn(2) + 0.3).alias("age"))
    report = collect_by_key(
        sketched_numeric_report(Cohorts(reference_df, current_df), 0.001), "feature"
    )
    reference, current = (
        df.toArrow()["age"].to_numpy() for df in (reference_df, current_df)
    )
    deciles = report["age"].deciles
    assert (deciles[0], deciles[-1]) == (reference.min(), reference.max())
    for i in range(1, 10):
        assert_rank_error(reference, deciles[i], i / 10, 0.001)
    assert report["age"].psi == pytest.approx(
        histogram_psi(reference, current, deciles)
    )
    assert tuple(report["total_income"])[1:5] == (0, 0, [], None)
