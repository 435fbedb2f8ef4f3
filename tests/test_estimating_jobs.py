"""End-to-end tests of approximation and fitting jobs against exact results on dirty data."""

import math
from datetime import date

import numpy as np
import pytest

from riskwatch.plans.delayed_labels import logistic_recalibration
from riskwatch.plans.model_review import approx_model_auc
from riskwatch.plans.monitoring import approx_numeric_drift
from tests.builders import (
    collect_by_key,
    make_loan,
    make_outcome,
    pairwise_auc,
    pending_loan,
    make_prediction,
    random_loans,
    make_registry_tables,
)


def is_known(value):
    return value is not None and not (
        isinstance(value, float) and not math.isfinite(value)
    )


def test_approx_monthly_auc_matches_pairwise_auc(spark, source):
    def compute_margin(row):
        income = row["total_income"]
        has_high_ratio = (80000 / income if income else median_ratio) >= 5
        return has_high_ratio + 1.5 * (row["has_existing_loan"] == "Yes")

    loans = [*random_loans(450), make_loan(loan_origination_date="2025-02-30")]
    median_ratio = np.median(
        [80000 / row["total_income"] for row in loans if row["total_income"]]
    )
    tables = source(
        loans=[*loans, pending_loan(), make_loan(target=7)], **make_registry_tables()
    )
    auc_by_month = collect_by_key(approx_model_auc(spark, tables), "origination_month")
    assert tuple(auc_by_month.pop(None)) == (None, 1, 0, None)
    assert sorted(auc_by_month) == [date(2025, month, 1) for month in range(1, 10)]
    for month, actual in auc_by_month.items():
        rows = [
            row for row in loans if row["loan_origination_date"] == f"{month:%Y-%m}-10"
        ]
        exact_auc = pairwise_auc([(compute_margin(row), row["target"]) for row in rows])
        assert (actual.loan_count, actual.auc_estimate) == (
            50,
            pytest.approx(exact_auc, abs=0.005),
        )


def test_approx_drift_reports_exact_counts_and_detects_shift(spark, source):
    loans = random_loans(300)
    log = [
        make_prediction(str(i), total_income=9000.0 + i if i else math.nan)
        for i in range(40)
    ]
    report = collect_by_key(
        approx_numeric_drift(spark, source(loans=loans, prediction_log=log)), "feature"
    )
    incomes = sorted(filter(is_known, (row["total_income"] for row in loans)))
    row = report["total_income"]
    assert (row.reference_count, row.current_count) == (len(incomes), 39)
    ranks = [incomes.index(decile) for decile in row.deciles]
    assert ranks == pytest.approx(np.linspace(0, len(incomes) - 1, 11).tolist(), abs=1)
    assert (row.status, report["bureau_score"].status) == (
        "SIGNIFICANT_SHIFT",
        "INSUFFICIENT_DATA",
    )


def test_recalibration_on_two_distinct_scores_matches_closed_form(spark, source):
    # The default rate is 25% at score 0 and 75% at score 1; both scores are clipped.
    labelled = [(0.0, i < 1) for i in range(4)] + [(1.0, i < 3) for i in range(4)]
    log = [make_prediction(str(i), score) for i, (score, _) in enumerate(labelled)]
    outcomes = [
        make_outcome(i, str(i), 90 * label) for i, (_, label) in enumerate(labelled)
    ]
    incomplete = [
        make_prediction("no score", math.nan, actual_target=1),
        make_prediction("no label"),
    ]
    tables = source(prediction_log=[*log, log[0], *incomplete], loan_outcomes=outcomes)
    (fit,) = logistic_recalibration(spark, tables).collect()
    assert fit[1:] == pytest.approx((8, 0, math.log(3) / math.log(99)), abs=1e-9)
