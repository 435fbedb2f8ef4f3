"""Sketch-based approximate aggregates with bounded error and fixed-size state."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers estimate a distinct count with a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14


def approx_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Aggregate: estimate quantiles to within ``rank_error``; null if there are no values.

    A KLL sketch of size k has a rank error of about 1.2 / k (one standard deviation), so the size
    chosen here puts the bound at eight standard deviations.
    """
    sketch = F.kll_sketch_agg_double(value, round(10 / rank_error))
    return F.when(
        F.count(value) > 0,
        F.kll_sketch_get_quantile_double(sketch, F.lit(list(probabilities))),
    )


def approx_distinct_count(value_hash: Column) -> Column:
    """Aggregate: estimate the number of distinct non-null 64-bit hashes with HyperLogLog."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS))
