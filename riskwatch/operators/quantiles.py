"""Exact quantiles for any number of groups of any size.

Spark's ``percentile`` holds all values of a group in one task's memory. This module instead counts
each distinct value, computes distributed running totals in value order, and evaluates each
quantile as a regular aggregate that selects the values at its rank.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.functions.values import total
from riskwatch.operators.ordering import with_running_totals


def value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group, as ``rows``."""
    return (
        df.dropna(subset="value")
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("rows"))
    )


def cumulative_distribution(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    weight_cols: Sequence[str] = ("rows",),
) -> DataFrame:
    """Compute running totals per distinct ``value`` for :func:`quantile` and :func:`describe`.

    Each column in ``weight_cols`` represents a separate population over the same values.
    """
    sum_exprs = {weight: F.col(weight) for weight in weight_cols}
    sum_exprs |= {
        f"{weight}_sum": F.col(weight) * F.col("value") for weight in weight_cols
    }
    return with_running_totals(counts_df, group_cols, ["value"], sum_exprs)


def quantile(share: float, weight: str = "rows") -> Column:
    """Aggregate a cumulative distribution to the interpolated value at ``(n - 1) * share``.

    The position uses integer arithmetic, so a quantile that falls on a value equals it exactly.
    """
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    position = f"(({weight}_total - 1) * {numerator})"
    lower, upper = (
        f"min(if({weight} > 0 AND {weight}_through > {index} div {denominator}, value, NULL))"
        for index in (position, f"({position} + {denominator - 1})")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} % {denominator}) / {denominator}"
    )


def describe(weight: str = "rows") -> dict[str, Column]:
    """Return summary aggregates over a cumulative distribution.

    Includes the count, mean, sample standard deviation and five-number summary.
    """
    frequency, value = F.col(weight), F.col("value")
    count = total(frequency)
    observed = F.when(frequency > 0, value)
    deviation = value - F.try_divide(f"{weight}_sum_total", f"{weight}_total")
    # A single distinct value has zero variance, regardless of rounding error in the mean.
    sum_squares = F.when(
        F.count(observed) > 1, F.sum(frequency * deviation * deviation)
    ).otherwise(0.0)
    return {
        "value_count": count,
        "mean": F.try_divide(F.sum(frequency * value), count),
        "std": F.when(count > 1, F.sqrt(sum_squares / (count - 1))),
        "minimum": F.min(observed),
        "p25": quantile(0.25, weight),
        "p50": quantile(0.5, weight),
        "p75": quantile(0.75, weight),
        "maximum": F.max(observed),
    }
