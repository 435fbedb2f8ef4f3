"""Unpenalised logistic regression, fitted on counts aggregated in Spark.

The likelihood depends only on the class counts for each distinct design matrix row. Unlike
``LogisticRegression``, these fits report when there is no unique finite optimum.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.errors import RiskwatchError
from riskwatch.functions.metrics import sigmoid
from riskwatch.operators.joins import prepare_lookup_table, null_safe_join
from riskwatch.session import materialize, create_small_dataframe

MAX_INDICATORS = 16

_TOLERANCE = 1e-9
_MAX_STEPS = 100
_MAX_CONDITION_NUMBER = 1e12


def _fit_newton(
    design: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray | None:
    """Return maximum likelihood weights, or None if ill-conditioned or not converged."""

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return positives @ np.logaddexp(0, -margins) + negatives @ np.logaddexp(
            0, margins
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        margins = design @ weights
        prob, complement = np.exp(-np.logaddexp(0, [-margins, margins]))
        hessian = design.T * ((positives + negatives) * prob * complement) @ design
        eigenvalues = np.linalg.eigvalsh(hessian)
        if eigenvalues[0] * _MAX_CONDITION_NUMBER <= eigenvalues[-1]:
            return None
        step = np.linalg.solve(
            hessian, design.T @ (positives * complement - negatives * prob)
        )
        if np.abs(step).max() < _TOLERANCE:
            return weights + step
        while loss(weights + step) > loss(weights) * (1 + _TOLERANCE):
            step /= 2
        weights += step
    return None


def fit_indicators(df: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
    """Regress binary ``target`` on boolean terms, returning ``row_count`` and ``weight`` per term.

    The input aggregates to at most ``2 ** len(terms)`` patterns, regardless of its size.
    """
    if len(terms) > MAX_INDICATORS:
        raise ValueError(
            f"At most {MAX_INDICATORS} terms can be fitted, not {len(terms)}"
        )
    flags = [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in terms.items()
    ]
    patterns = (
        df.groupBy(*flags).agg(F.sum("target"), F.sum(1 - F.col("target"))).collect()
    )
    table = np.array(sorted(patterns), float).reshape(-1, len(terms) + 2)
    design = table[:, :-2]
    positives = table[:, -2]
    negatives = table[:, -1]
    # Whether an optimum exists depends only on which counts are non-zero, not on their magnitude.
    has_optimum = (
        _fit_newton(design, np.sign(positives), np.sign(negatives)) is not None
    )
    weights = _fit_newton(design, positives, negatives) if has_optimum else None
    counts = (positives + negatives) @ design
    records = (
        {
            "term": name,
            "row_count": int(count),
            "weight": None if weights is None else weights[i],
        }
        for i, (name, count) in enumerate(zip(terms, counts, strict=True))
    )
    return create_small_dataframe(
        df.sparkSession,
        records,
        {"term": "string", "row_count": "bigint", "weight": "double"},
    )


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def _initial_coefficients(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group on probabilities rounded to four decimals (at most 10,000 rows per group)."""

    def fit_group(bins: pa.Table) -> pa.Table:
        x, positives, negatives = (
            bins[name].to_numpy() for name in ("x", "positives", "negatives")
        )
        coefs = _fit_newton(np.column_stack([np.ones_like(x), x]), positives, negatives)
        intercept, slope = (0.0, 0.0) if coefs is None else coefs
        return pa.table(
            {
                **{key: bins[key][:1] for key in keys},
                "intercept": [intercept],
                "slope": [slope],
            }
        )

    bins = counts.groupBy(*keys, _logit(F.round("probability", 4)).alias("x")).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    schema = bins.selectExpr(*keys, "x AS intercept", "x AS slope").schema
    return bins.groupBy(*keys).applyInArrow(fit_group, schema)


def _newton_step(counts: DataFrame, coefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply one Newton step per group on the exact counts; ``moved`` is the largest change."""
    x = _logit(F.col("probability"))
    margin = F.col("intercept") + F.col("slope") * x
    residual = F.col("positives") * sigmoid(-margin) - F.col("negatives") * sigmoid(
        margin
    )
    weight = F.expr("positives + negatives") * sigmoid(margin) * sigmoid(-margin)
    # Solve by Cramer's rule, with gradient (g0, g1) and Hessian [[h0, h1], [h1, h2]].
    g0, g1, h0, h1, h2 = map(
        F.sum, (residual, residual * x, weight, weight * x, weight * x * x)
    )
    det = h0 * h2 - h1 * h1
    d_intercept, d_slope = (
        F.try_divide(num, det) for num in (h2 * g0 - h1 * g1, h0 * g1 - h1 * g0)
    )
    return (
        null_safe_join(counts, prepare_lookup_table(coefs), keys)
        .groupBy(*keys)
        .agg(
            (F.first("intercept") + d_intercept).alias("intercept"),
            (F.first("slope") + d_slope).alias("slope"),
            F.greatest(F.abs(d_intercept), F.abs(d_slope)).alias("moved"),
        )
    )


def fit_recalibration(
    df: DataFrame, keys: Sequence[str], probability: Column
) -> DataFrame:
    """Regress ``label`` on logit(probability), returning ``intercept`` and ``slope`` per group.

    Both are null where the classes do not overlap. Each group is initialised from a fit on binned
    probabilities, then refined on the exact values. Each Newton step updates all groups in a
    single aggregation.
    """
    counts = materialize(
        df.groupBy(*keys, probability.alias("probability")).agg(
            F.sum("label").alias("positives"),
            F.sum(1 - F.col("label")).alias("negatives"),
        )
    )
    pos_prob, neg_prob = (
        F.when(F.col(name) > 0, F.col("probability"))
        for name in ("positives", "negatives")
    )
    groups = counts.groupBy(*keys).agg(
        F.expr("sum(positives + negatives)").alias("row_count"),
        (
            (F.min(pos_prob) < F.max(neg_prob)) & (F.min(neg_prob) < F.max(pos_prob))
        ).alias("overlap"),
    )
    coefs = null_safe_join(
        _initial_coefficients(counts, keys), groups.filter("overlap"), keys, "left_semi"
    )
    for _ in range(_MAX_STEPS):
        updated = materialize(_newton_step(counts, coefs, keys))
        coefs = updated.drop("moved")
        if updated.filter(
            f"moved IS NULL OR moved > {_TOLERANCE} * (1 + abs(slope))"
        ).isEmpty():
            return null_safe_join(groups.drop("overlap"), coefs, keys, "left")
    raise RiskwatchError(f"The recalibration did not converge in {_MAX_STEPS} steps")
