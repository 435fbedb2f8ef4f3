"""Leakage-safe feature preparation and loan selection for training and scoring."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwatch.errors import FeatureError
from riskwatch.functions.loans import is_matured, is_pending, loan_to_income
from riskwatch.functions.values import finite_or_null, parse_date
from riskwatch.operators.selection import exact_median
from riskwatch.schema import FEATURES, LEAKAGE_COLUMNS, RATIO_COLUMN
from riskwatch.session import materialize

FALLBACK_BATCH_SIZE = 100


def available_columns(df: DataFrame) -> set[str]:
    """Return the lowercase names of the columns present in or derivable from ``df``."""
    names = {name.lower() for name in df.columns}
    return (
        names | {RATIO_COLUMN}
        if {"loan_asset_cost", "total_income"} <= names
        else names
    )


def validate_features(df: DataFrame, features: Iterable[str] = FEATURES) -> None:
    """Raise ``FeatureError`` if any feature leaks the target or is unavailable in ``df``."""
    features = list(features)
    if leaking := [name for name in features if name.lower() in LEAKAGE_COLUMNS]:
        raise FeatureError(
            f"Leakage columns cannot be model features: {', '.join(leaking)}"
        )
    available = available_columns(df)
    if missing := [name for name in features if name.lower() not in available]:
        raise FeatureError(
            f"Model features are absent from the data: {', '.join(missing)}"
        )


def filter_training_rows(loans: DataFrame) -> DataFrame:
    """Return the matured loans with a label of 0 or 1."""
    return loans.filter(is_matured() & F.col("target").isin(0, 1))


def with_features(loans: DataFrame, ratio_fill: float | None = None) -> DataFrame:
    """Turn NaN and infinite features into null and derive the loan-to-income ratio.

    A missing ratio takes ``ratio_fill``. Rows without a cost or income column get no ratio.
    """
    cleaned = {
        name: finite_or_null(name)
        for name, dtype in loans.dtypes
        if name in FEATURES and dtype == "double"
    }
    if {"loan_asset_cost", "total_income"} <= available_columns(loans):
        cleaned[RATIO_COLUMN] = F.coalesce(loan_to_income(), F.lit(ratio_fill))
    return loans.withColumns(cleaned)


def median_ratio(loans: DataFrame) -> float | None:
    """The exact median loan-to-income ratio of the loans."""
    return exact_median(loans, loan_to_income())


def with_batch_median_ratio(loans: DataFrame) -> DataFrame:
    """Prepare features, imputing missing ratios with the batch median."""
    return with_features(loans, median_ratio(loans))


def build_training_table(
    loans: DataFrame, extra_cols: Sequence[str] = ("loan_account_no",)
) -> DataFrame:
    """Select training features and target, imputing ratios with the matured loans' median."""
    validate_features(loans)
    train_df = with_features(
        filter_training_rows(loans), median_ratio(loans.filter(is_matured()))
    )
    return train_df.select(*extra_cols, *FEATURES, "target")


def get_latest_loans(loans: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` most recently originated loans; unparseable dates sort last."""
    latest_first = F.desc_nulls_last(parse_date("loan_origination_date"))
    latest_loans = loans.orderBy(
        latest_first, F.asc_nulls_last("loan_account_no")
    ).limit(count)
    # The limit is non-deterministic on ties, so materialize to keep repeated reads consistent.
    return materialize(latest_loans)


def select_loans_to_score(loans: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return the loans with a pending label, falling back to the latest loans if there are none.

    ``max_rows`` limits the result, with pending loans selected in account number order.
    """
    pending = loans.filter(is_pending())
    if pending.isEmpty():
        return get_latest_loans(loans, max_rows or FALLBACK_BATCH_SIZE)
    if max_rows:
        return materialize(
            pending.orderBy(F.asc_nulls_last("loan_account_no")).limit(max_rows)
        )
    return pending
