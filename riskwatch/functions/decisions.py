"""Map a probability of default to a decision and its applicant-facing reasons."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.values import ColumnOrName, as_column, matching_condition_names

LIST_SEPARATOR = " | "


class RiskFactor(NamedTuple):
    """A heuristic risk rule with its scorecard term, display text and SQL condition."""

    term: str
    wording: str
    condition: str


# Rule-based risk factors, in the order they are reported to applicants.
RISK_FACTORS = (
    RiskFactor("no_bureau", "No bureau history", "bureau_score = -1"),
    RiskFactor(
        "low_bureau", "Low bureau score", "bureau_score < 600 AND bureau_score != -1"
    ),
    RiskFactor("low_income", "Low declared monthly income", "total_income < 12000"),
    RiskFactor(
        "many_dependents", "High number of dependents", "number_of_dependents >= 4"
    ),
    RiskFactor(
        "existing_loan", "Has existing loan obligation", "has_existing_loan = 'Yes'"
    ),
    RiskFactor(
        "high_loan_to_income",
        "High loan-to-income ratio",
        "loan_asset_cost / if(total_income < 1, 1, total_income) > 6",
    ),
    RiskFactor("rented", "Rented residence", "res_resident_status = 'Rented'"),
    RiskFactor("young", "Young borrower profile", "age < 22"),
    RiskFactor(
        "low_down_payment",
        "Low down payment ratio",
        "down_payment_amount / if(loan_asset_cost < 1, 1, loan_asset_cost) < 0.12",
    ),
)
NO_RISK_FACTOR = "No major rule-based risk factor detected"

# Standard reasons for each decision band. The two review bands append the first risk factor.
LOW_RISK_REASONS = (
    "Low predicted default probability",
    "Application is within acceptable risk range",
    "Proceed with normal document verification",
)
MODERATE_RISK_REASONS = (
    "Moderate predicted default probability",
    "Manual review recommended before approval",
)
HIGH_RISK_REASONS = (
    "High predicted default probability",
    "Manual review required before decision",
)


def _select_by_risk_band(
    score: ColumnOrName, low: Column | str, moderate: Column | str, high: Column | str
) -> Column:
    score = as_column(score)
    return (
        F.when(score < policy.REVIEW_THRESHOLD, low)
        .when(score < policy.DEFAULT_THRESHOLD, moderate)
        .otherwise(high)
    )


def decision(score: ColumnOrName) -> Column:
    """Return the three-way decision. Pass the unrounded score: 0.34996 is not high risk."""
    return _select_by_risk_band(
        score, "APPROVED", "NEEDS_MANUAL_REVIEW", "HIGH_RISK_MANUAL_REVIEW"
    )


def predicts_default(
    score: ColumnOrName, threshold: float = policy.DEFAULT_THRESHOLD
) -> Column:
    """Return whether the score is at or above the threshold."""
    return as_column(score) >= threshold


def binary_decision(score: ColumnOrName) -> Column:
    """Return the two-way decision used by analysts, which has no moderate-risk band."""
    return F.when(predicts_default(score), "NEEDS REVIEW").otherwise("APPROVED")


def format_percent(score: ColumnOrName) -> Column:
    """Format the score as a percentage, e.g. ``7.50%``."""
    return F.format_string("%.2f%%", as_column(score) * 100)


def risk_factors() -> Column:
    """Return the descriptions of the row's risk factors, or ``[NO_RISK_FACTOR]`` if none apply."""
    matched = matching_condition_names(
        {factor.wording: F.expr(factor.condition) for factor in RISK_FACTORS}
    )
    return F.when(F.size(matched) > 0, matched).otherwise(F.lit([NO_RISK_FACTOR]))


def top_reasons(score: ColumnOrName, factors: ColumnOrName) -> Column:
    """Return the three reasons reported with a decision."""
    first_factor = F.get(factors, 0)
    return _select_by_risk_band(
        score,
        F.array(*map(F.lit, LOW_RISK_REASONS)),
        F.array(*map(F.lit, MODERATE_RISK_REASONS), first_factor),
        F.array(*map(F.lit, HIGH_RISK_REASONS), first_factor),
    )


def is_label_pending() -> Column:
    """Return whether the logged prediction's label status is pending."""
    return F.col("label_status").rlike("(?i)PENDING")
