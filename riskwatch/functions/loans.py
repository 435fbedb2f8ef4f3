"""Loan column expressions: maturity, default label, range checks and loan-to-income ratio."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.values import (
    ColumnOrName,
    as_column,
    finite_or_null,
    missing_to_null,
)
from riskwatch.schema import LOAN_COLUMNS


def _matches_flag(flag: str) -> Column:
    """Match the maturity flag, ignoring case. Unlike a regex, IN supports Parquet pushdown."""
    case_variants = map("".join, product(*zip(flag.lower(), flag.upper(), strict=True)))
    return F.expr(f"string(label_is_mature) IN {tuple(case_variants)}")


def is_matured() -> Column:
    """Return whether the loan's outcome is already observable."""
    return _matches_flag("true")


def is_pending() -> Column:
    """Return whether the outcome is pending. An invalid flag is neither pending nor matured."""
    return _matches_flag("false")


def valid_label(label: ColumnOrName) -> Column:
    """Return the label if it is 0 or 1, otherwise null."""
    label = as_column(label)
    return F.when(label.isin(0, 1), label)


def default_label(days_past_due: ColumnOrName) -> Column:
    """Return 1 if days past due reach the threshold for default, else 0; null if unknown."""
    return (as_column(days_past_due) >= policy.DEFAULT_DAYS_PAST_DUE).cast("int")


def expected_label_date(start_date: ColumnOrName) -> Column:
    """Return the date the label becomes available for a loan starting on ``start_date``."""
    return F.date_add(start_date, policy.LABEL_WINDOW_DAYS)


def loan_to_income() -> Column:
    """Return asset cost divided by monthly income; null if either is missing or income is 0."""
    return finite_or_null(
        F.try_divide("loan_asset_cost", finite_or_null("total_income"))
    )


def in_range(name: str, ranges: Mapping[str, tuple[float, float | None]]) -> Column:
    """Return whether the column is within its inclusive range; null if the value is missing.

    ``bureau_score`` also accepts the sentinel value for no bureau history.
    """
    low, high = ranges[name]
    value = missing_to_null(name, LOAN_COLUMNS[name])
    in_bounds = value >= low if high is None else value.between(low, high)
    return (
        in_bounds | (value == policy.NO_BUREAU_HISTORY)
        if name == "bureau_score"
        else in_bounds
    )


def worked_before_working_age() -> Column:
    """Return whether years in occupation exceed the borrower's years since working age."""
    return (
        F.col("years_in_occupation") > F.col("age").cast("double") - policy.WORKING_AGE
    )


def mature_share_status(share: ColumnOrName) -> Column:
    """Return PASS if the share of matured loans is within the expected range, else WARN."""
    return F.when(
        as_column(share).between(*policy.MATURE_SHARE_RANGE), "PASS"
    ).otherwise("WARN")
