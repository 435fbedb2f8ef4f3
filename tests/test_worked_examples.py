"""Test reports on small tables against results computed by hand or with NumPy, independently of SQL.

The tables include ties, nulls and duplicate rows. Jobs whose plan depends on input size run with both plans.
"""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from riskwatch.catalog import JOBS
from riskwatch.models.trees import Node
from tests.builders import (
    make_loan,
    make_auc_metric,
    make_outcome,
    pending_loan,
    make_prediction,
    make_registry_tables,
    make_request,
)

NAN = math.nan

# Test model scores for a standard applicant, a high loan-to-income ratio and an existing loan.
LOW, MIDDLE, HIGH = (1 / (1 + math.exp(-margin)) for margin in (-2, -1, -0.5))


def tidy(value):
    if isinstance(value, list | tuple):
        return tuple(map(tidy, value))
    return round(float(value), 9) if isinstance(value, float) else value


def psi(reference, current):
    distributions = [np.array(counts) / sum(counts) for counts in (reference, current)]
    expected, actual = (
        np.where(proportions == 0, 1e-4, proportions) for proportions in distributions
    )
    return float((actual - expected) @ np.log(actual / expected))


@pytest.fixture
def check(spark, source):
    """Return a helper asserting that a job's rows, optionally filtered, equal the expected rows in any order."""

    def assert_job_rows(job_name, *expected, where="true", **options):
        actual = JOBS[job_name](spark, source(), **options).filter(where).collect()
        assert Counter(map(tidy, actual)) == Counter(map(tidy, expected)), job_name

    return assert_job_rows


def test_drift_statistics(source, check, either_path):
    # The distinct deciles of these eleven ages are 20, 30 and 40, giving bins of 4 and 7 loans.
    ages = [20] * 4 + [30] * 4 + [40] * 3
    reference_loans = [
        make_loan(age=age, gender="Male" if age == 20 else "Female")
        for age in [*ages, None]
    ]
    current = [
        (20, "Male"),
        (20, "Male"),
        (29, "Male"),
        (40, "Female"),
        (41, None),
        (None, "new"),
    ]
    source(
        loans=[*reference_loans, *[pending_loan(age=age) for age, _ in current]],
        prediction_log=[
            make_prediction("p", age=a, gender=g, decision=g) for a, g in current
        ],
    )
    age_psi = psi([4, 7], [3, 1])
    too_few_rows = "TOO_FEW_ROWS_FOR_RELIABLE_DRIFT"
    age_filter = "feature = 'age'"
    check(
        "psi_bin_detail",
        (
            "age",
            1,
            20.0,
            30.0,
            4,
            3,
            4 / 11,
            0.75,
            (0.75 - 4 / 11) * math.log(0.75 * 11 / 4),
        ),
        (
            "age",
            2,
            30.0,
            40.0,
            7,
            1,
            7 / 11,
            0.25,
            (0.25 - 7 / 11) * math.log(0.25 * 11 / 7),
        ),
        where=age_filter,
    )
    check(
        "monthly_feature_drift",
        (date(2026, 3, 1), "age", 6, age_psi, too_few_rows),
        where=age_filter,
    )
    check(
        "branch_drift", ("text", "age", 12, 6, age_psi, too_few_rows), where=age_filter
    )
    check("ks_drift", ("age", 11, 5, 3 / 5 - 4 / 11), where=age_filter)
    chi_square = (3 - 2) ** 2 / 2 + (1 - 4) ** 2 / 4
    check("chi_square_drift", ("gender", chi_square, 1, 2), where="feature = 'gender'")
    rare_decisions = [(decision, 1, 0.1667) for decision in ("Female", None, "new")]
    check("decision_monitoring", ("Male", 3, 0.5), *rare_decisions)


def test_weekly_score_drift(source, check):
    score_day_pairs = [
        (0.1, 2),
        (0.35, 8),
        (NAN, 8),
        (0.1, 9),
        (0.1, 9),
        (0.0999, 15),
        (0.5, 23),
    ]
    source(
        prediction_log=[
            make_prediction("p", p, f"2026-03-{day:02d}T23:59:59")
            for p, day in score_day_pairs
        ]
    )
    check(
        "weekly_score_drift",
        ("v1", date(2026, 3, 2), 2, 0.225, 0.5, None),
        ("v1", date(2026, 3, 9), 3, 0.2999 / 3, 0.0, psi([0, 1, 1], [1, 2, 0])),
        ("v1", date(2026, 3, 23), 1, 0.5, 1.0, None),
    )


def test_delayed_label_reports(source, check, either_path):
    scores = {
        "a": 0.8,
        "b": 0.4,
        "c": 0.4,
        "d": 0.1,
        "unscored": NAN,
        "unreported": 0.9,
    }
    factors = {"a": "x | y | x", "c": "x | "}
    predictions = [
        make_prediction(name, p, risk_factors=factors.get(name))
        for name, p in scores.items()
    ]
    outcomes = [
        make_outcome(1, "a", 90),
        make_outcome(2, "b", 0, "2026-05-29T23:00:00", None),
    ]
    outcomes += [
        make_outcome(3, "b", 95),
        make_outcome(4, "c", 89, "2026-06-11T00:00:00"),
    ]
    outcomes += [make_outcome(5, "d", 0), make_outcome(6, "unscored", None)]
    source(prediction_log=predictions * 2, loan_outcomes=outcomes * 2)
    check(
        "roc_curve",
        (0.8, 1, 0, 0.5, 0, 1),
        (0.4, 2, 1, 1, 0.5, 2 / 3),
        (0.1, 2, 2, 1, 1, 0.5),
    )
    march_metrics = (
        "v1",
        date(2026, 3, 1),
        4,
        0.5,
        0.875,
        0.6667,
        1.0,
        0.8,
        False,
        True,
    )
    check("monthly_model_performance", march_metrics)
    bands = [(8, 1, 0.8, 1, 0.04), (4, 2, 0.4, 0.5, 0.26), (1, 1, 0.1, 0, 0.01)]
    check("calibration_table", *[("v1", *band) for band in bands])
    check("risk_factor_default_rates", ("x", 2, 0.5, 0.6, 1.0), ("y", 1, 1.0, 0.8, 2.0))
    check(
        "label_delay_by_branch",
        ("North", 3, 16 / 3, 2, 11, 12, 0),
        (None, 1, -1, -1, -1, -1, 1),
    )


def test_live_ab_test_compares_versions_on_overlapping_days(source, check, either_path):
    rng, predictions = np.random.default_rng(6), []
    for version, days in (("old", (1, 2, 3)), ("new", (2, 3, 4)), (None, (2,))):
        for i in range(60):
            score = int(rng.integers(10)) / 10
            predicted_at, label = f"2026-03-0{days[i % len(days)]}T10:00", int(
                rng.random() < score
            )
            fields = {"model_version": version, "actual_target": label}
            predictions.append(
                make_prediction(f"{version}{i}", score, predicted_at, **fields)
            )
    predictions.append(
        make_prediction(
            "lone", 0.5, "2026-03-04T09:00", model_version="rare", actual_target=1
        )
    )
    predictions.append(
        make_prediction("unlabelled", 0.5, "2025-01-01T09:00", model_version="rare")
    )
    source(prediction_log=predictions + predictions[:9], loan_outcomes=[])

    def compute_auc_stats(version, *days):
        version_rows = [row for row in predictions if row["model_version"] == version]
        rows = [row for row in version_rows if row["prediction_timestamp"].day in days]
        positive_scores, negative_scores = (
            np.array(
                [
                    row["default_probability"]
                    for row in rows
                    if row["actual_target"] == label
                ]
            )
            for label in (1, 0)
        )
        concordance = (np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
        variance = sum(
            concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
        return len(rows), concordance.mean(), variance

    (_, old_auc, old_var), (_, new_auc, new_var) = compute_auc_stats(
        "old", 2, 3
    ), compute_auc_stats("new", 2, 3)
    std_error = math.sqrt(old_var + new_var)
    check(
        "live_ab_test",
        (
            "old",
            "new",
            2,
            40,
            40,
            old_auc,
            new_auc,
            new_auc - old_auc,
            std_error,
            new_auc >= old_auc - 0.02,
        ),
        (
            "rare",
            "new",
            1,
            1,
            20,
            None,
            compute_auc_stats("new", 4)[1],
            None,
            None,
            False,
        ),
    )


def test_serving_model_evaluation_reports(source, check, either_path):
    existing_loan = {"has_existing_loan": "Yes"}
    null_fields = {"gender": None, "branch_name": None}
    loans = [
        make_loan(),
        make_loan(),
        make_loan(target=1),
        make_loan(target=1, **existing_loan),
        make_loan(**existing_loan, **null_fields),
    ]
    flag_all_challenger = make_registry_tables(
        [[Node(cover=1.0, leaf_value=0.0)]], version_id=2, version_no=2
    )
    flag_all_challenger["model_versions"][0] |= {
        "stage": "None",
        "aliases": ["b", "a"],
        "run_id": None,
    }
    source(
        loans=loans,
        run_metrics=[make_auc_metric("default-risk-1", auc) for auc in (0.7, 0.8)],
    )
    source(**make_registry_tables())
    source(**flag_all_challenger)
    check(
        "fairness_audit",
        ("gender", "Female", 4, 0.5, 0.75, 1.25, 0.5, 0.0, 0.75),
        ("gender", "MISSING", 1, 0.0, 0.0, 0.0, None, 1.0, None),
        where="attribute = 'gender'",
    )
    check(
        "branch_model_performance",
        ("text", 4, 2, 3 * LOW + HIGH, 2 / (3 * LOW + HIGH), 0.75, False),
        (None, 1, 0, HIGH, 0.0, None, False),
    )
    round_1_log_loss = -np.log([1 - LOW] * 3 + [LOW] * 2).mean()
    round_2_log_loss = -np.log([1 - LOW, 1 - LOW, LOW, HIGH, 1 - HIGH]).mean()
    check(
        "boosting_round_curve",
        (1, 5, 0.5, round_1_log_loss),
        (2, 5, 3.5 / 6, round_2_log_loss),
        every=1,
    )
    check(
        "champion_challenger_comparison",
        ("serving", 1, 3.5 / 6, 0.5, 0.5, 0.5, 0.6, 2, 1, 1, 1, 0, True),
        ("challenger", 2, 0.5, 0.4, 1.0, 4 / 7, 0.4, 0, 3, 0, 2, 3, False),
    )
    check(
        "model_registry_listing",
        ("default-risk", 1, "Production", [], 0.8, 2, False),
        ("default-risk", 2, "None", ["a", "b"], None, 1, True),
    )
    importances = [
        ("num__loan_to_income_ratio", 1, 1, 0.8),
        ("cat__has_existing_loan_Yes", 2, 1, 0.2),
    ]
    check("top_feature_importances", *importances)


def test_review_queue_fallback_scoring_and_prediction_replay(
    source, check, either_path
):
    existing_loan = {"has_existing_loan": "Yes"}
    loans = [pending_loan(account, **existing_loan) for account in ("B", None, "B")]
    loans += [
        pending_loan("A", total_income=10000.0),
        pending_loan("C"),
        make_loan("0", **existing_loan),
    ]
    predictions = [make_prediction("same", 0.1192)] * 2 + [
        make_prediction("gap", NAN, decision=None)
    ]
    source(loans=loans, prediction_log=predictions, **make_registry_tables())
    high_risk = round(HIGH, 4), "HIGH_RISK_MANUAL_REVIEW"
    medium_risk = round(MIDDLE, 4), "NEEDS_MANUAL_REVIEW"
    queue = [
        ("B", *high_risk),
        ("B", *high_risk),
        (None, *high_risk),
        ("A", *medium_risk),
    ]
    check(
        "branch_review_queue",
        *[("text", rank, *row) for rank, row in enumerate(queue, 1)],
    )
    start_date = date(2026, 6, 4)
    label_date = date(2026, 9, 2)
    check(
        "score_newest_loans",
        ("A", start_date, *medium_risk, label_date),
        ("B", start_date, *high_risk, label_date),
        count=2,
    )
    check(
        "replay_logged_predictions",
        ("same", LOW, "APPROVED", LOW - 0.1192, True, False),
        ("gap", LOW, "APPROVED", None, False, True),
    )


def test_rejection_reasons_and_risk_factors(source, check):
    boundary_request = make_request(
        1, bureau_score=600, number_of_dependents=3, down_payment_amount=9600
    )
    risky_request = make_request(
        2, bureau_score=599, total_income=11999, res_resident_status=" rented"
    )
    invalid_requests = [
        make_request(3, age=17, gender="?"),
        make_request(4, age=71),
        make_request(5, None, "2026-10-21T00:00"),
    ]
    source(
        application_requests=[
            boundary_request,
            risky_request,
            *invalid_requests,
            *invalid_requests,
        ]
    )
    day = date(2026, 10, 20)
    reasons = [(day, "age", 2, 4, 0.5), (day, "gender", 1, 4, 0.25)]
    check("daily_rejection_reasons", *reasons, (date(2026, 10, 21), "body", 1, 1, 1.0))
    factors = [
        "Low bureau score",
        "Low declared monthly income",
        "High loan-to-income ratio",
    ]
    no_risk_factors = ["No major rule-based risk factor detected"]
    check(
        "application_risk_factors",
        (1, no_risk_factors),
        (2, [*factors, "Rented residence"]),
    )
