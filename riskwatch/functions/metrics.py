"""Column expressions for classification and distribution drift metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.functions.values import ColumnOrName, as_column, matching_condition_names

CONFUSION_COUNTS = (
    "true_negative",
    "false_positive",
    "false_negative",
    "true_positive",
)
RATES = ("precision", "recall", "f1", "accuracy")
PROBABILITY_BANDS = 10

# Replaces a zero share to avoid log(0) in the population stability index (PSI).
EMPTY_BIN_SHARE = 0.0001


def classification_rates() -> dict[str, Column]:
    """Compute precision, recall, F1 and accuracy from confusion counts; 0 on division by zero."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNTS)
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "accuracy": (tp + tn, tn + fp + fn + tp),
    }
    return {
        name: F.coalesce(F.try_divide(*parts), F.lit(0.0))
        for name, parts in fractions.items()
    }


def failed_metrics() -> Column:
    """Return the names of metrics below their retraining threshold. Null metrics pass."""
    return matching_condition_names(
        {name: F.col(name) < floor for name, floor in policy.METRIC_FLOORS.items()}
    )


def is_within_auc_tolerance(auc: ColumnOrName, benchmark: ColumnOrName) -> Column:
    """Return whether the AUC is within the benchmark's promotion tolerance; null if either is."""
    return as_column(auc) >= as_column(benchmark) - policy.PROMOTION_TOLERANCE


def probability_band(score: ColumnOrName) -> Column:
    """Return the score's bin index: the number of edges from 0.1 to 0.9 at or below it."""
    score = as_column(score)
    bin_edges = [i / PROBABILITY_BANDS for i in range(1, PROBABILITY_BANDS)]
    return sum((score >= edge).cast("int") for edge in bin_edges)


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-as_column(margin)))


def softplus(margin: Column) -> Column:
    """Compute ``ln(1 + exp(margin))`` without overflow. This is the log loss for label 0."""
    return F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def psi_term(reference_share: ColumnOrName, current_share: ColumnOrName) -> Column:
    """Return one bin's contribution to the population stability index."""
    reference, current = (
        F.when(share == 0, EMPTY_BIN_SHARE).otherwise(share)
        for share in map(as_column, (reference_share, current_share))
    )
    return (current - reference) * F.log(current / reference)


def jensen_shannon_term(
    reference_share: ColumnOrName, current_share: ColumnOrName
) -> Column:
    """Return one bin's contribution to the Jensen-Shannon divergence, in bits."""
    shares = [as_column(reference_share), as_column(current_share)]
    mixture = (shares[0] + shares[1]) / 2
    return (
        sum(F.when(s > 0, s * F.log2(s / mixture)).otherwise(0.0) for s in shares) / 2
    )


def psi_status(psi: ColumnOrName, current_row_count: ColumnOrName) -> Column:
    """Classify drift from the unrounded PSI and the current sample size."""
    psi = as_column(psi)
    too_few_rows = as_column(current_row_count) < policy.MIN_RELIABLE_ROWS
    return (
        F.when(psi.isNull(), "INSUFFICIENT_DATA")
        .when(too_few_rows, "TOO_FEW_ROWS_FOR_RELIABLE_DRIFT")
        .when(psi < policy.MODERATE_PSI, "STABLE")
        .when(psi < policy.SIGNIFICANT_PSI, "MODERATE_SHIFT")
        .otherwise("SIGNIFICANT_SHIFT")
    )


def is_drift_alert(status: ColumnOrName) -> Column:
    """Return whether a PSI status should raise a drift alert."""
    return as_column(status).isin("MODERATE_SHIFT", "SIGNIFICANT_SHIFT")
