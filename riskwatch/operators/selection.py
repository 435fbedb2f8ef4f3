"""Exact quantiles of a few large series, using iterative histogram refinement instead of sorting.

Each scan counts values in a bounded number of buckets; only buckets containing a target rank are
refined. Raw values are never shuffled, and two scans usually resolve every rank. For quantiles of
many groups, see :mod:`riskwatch.operators.quantiles`.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwatch.functions.values import finite_or_null
from riskwatch.session import materialize, create_small_dataframe

# Maximum number of buckets collected to the driver per refinement scan, across all series.
BUCKET_BUDGET = 200_000

# Materialize values that need further scans once they are at most this fraction of those scanned.
_SET_ASIDE_SHARE = 0.05

# Monotonic log scale with steps of about 0.8%; the full double range spans under 200,000 steps.
_LOG_SCALE = "int(signum(value) * log1p(abs(value)) * 128)"


class _Bucket(NamedTuple):
    """A histogram bucket of ``rows`` values in ``[low, high]``, starting at rank ``below``."""

    series: int
    step: int
    low: float
    high: float
    rows: int
    below: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a zero-based rank, or None if the bounds do not determine it."""
        if rank == self.below + self.rows - 1:
            return self.high
        return self.low if rank == self.below or self.low == self.high else None


def _histogram(
    df: DataFrame, parent_col: str, bucket_expr: str, start_ranks: Sequence[int] = ()
) -> dict[int, list[_Bucket]]:
    """Return each parent's non-empty buckets in ascending order, ranked from ``start_ranks``."""
    table = (
        df.groupBy(
            F.col(parent_col).alias("parent"),
            "series",
            "step",
            F.expr(bucket_expr).alias("cell"),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("rows"),
        )
        .drop("cell")
        .toArrow()
    )
    buckets: dict[int, list[_Bucket]] = defaultdict(list)
    rank_offsets = defaultdict(int, enumerate(start_ranks))
    for parent_id, *fields in zip(
        *table.sort_by("low").to_pydict().values(), strict=True
    ):
        buckets[parent_id].append(_Bucket(*fields, rank_offsets[parent_id]))
        rank_offsets[parent_id] += buckets[parent_id][-1].rows
    return buckets


def _find_bucket_by_rank(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.below) - 1]


def _filter_to_buckets(df: DataFrame, buckets: Sequence[_Bucket]) -> DataFrame:
    """Filter to values in the given buckets, adding the ``bucket`` index, bounds and row count."""
    ranges_df = create_small_dataframe(
        df.sparkSession,
        ({"bucket": index, **bucket._asdict()} for index, bucket in enumerate(buckets)),
        {
            "bucket": "int",
            "series": "int",
            "step": "int",
            "low": "double",
            "high": "double",
            "rows": "bigint",
        },
    )
    # Small enough to broadcast: there is at most one range per target rank.
    joined_df = df.join(F.broadcast(ranges_df), ["series", "step"])
    return joined_df.filter("value BETWEEN low AND high")


def _subdivide(
    df: DataFrame, buckets: Sequence[_Bucket], num_bins: int
) -> dict[_Bucket, list[_Bucket]]:
    """Split each bucket by distinct value if its rows fit in ``num_bins``, else by equal width."""
    bucket_expr = f"if(rows <= {num_bins}, value, floor((value - low) / (high - low) * {num_bins}))"
    sub_buckets = _histogram(
        _filter_to_buckets(df, buckets),
        "bucket",
        bucket_expr,
        [b.below for b in buckets],
    )
    return {bucket: sub_buckets[index] for index, bucket in enumerate(buckets)}


def exact_quantiles(
    df: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Compute linearly interpolated quantiles of a finite ``value`` column per ``series`` ID.

    Nulls are ignored, and series with no values are omitted.
    """
    df = df.filter("value IS NOT NULL").selectExpr(
        "series", "value", f"{_LOG_SCALE} AS step"
    )
    positions, bucket_by_rank, scan_size = {}, {}, 0
    for series, buckets in _histogram(df, "series", "step").items():
        max_rank = buckets[-1].below + buckets[-1].rows - 1
        scan_size += max_rank + 1
        positions[series] = [max_rank * Fraction(str(p)) for p in probabilities]
        for rank in {
            round_fn(pos)
            for pos in positions[series]
            for round_fn in (math.floor, math.ceil)
        }:
            bucket_by_rank[series, rank] = _find_bucket_by_rank(buckets, rank)

    while unresolved := {
        key: b for key, b in bucket_by_rank.items() if b.value_at(key[1]) is None
    }:
        buckets = sorted(set(unresolved.values()))
        num_bins = max(2, BUCKET_BUDGET // len(buckets))
        sizes = [b.rows for b in buckets]
        if max(sizes) > num_bins and sum(sizes) <= _SET_ASIDE_SHARE * scan_size:
            df = materialize(_filter_to_buckets(df, buckets).select(*df.columns))
            scan_size = sum(sizes)
        sub_buckets = _subdivide(df, buckets, num_bins)
        bucket_by_rank |= {
            key: _find_bucket_by_rank(sub_buckets[bucket], key[1])
            for key, bucket in unresolved.items()
        }

    def interpolate(series: int, position: Fraction) -> float:
        ranks = (math.floor(position), math.ceil(position))
        lower, upper = (
            Fraction(bucket_by_rank[series, rank].value_at(rank)) for rank in ranks
        )
        return float(lower + (upper - lower) * (position % 1))

    return {
        series: [interpolate(series, pos) for pos in targets]
        for series, targets in positions.items()
    }


def exact_median(rows: DataFrame, value: Column) -> float | None:
    """Return the median of the non-null values, or None if there are none."""
    medians = exact_quantiles(
        rows.select(F.lit(0).alias("series"), value.alias("value")), [0.5]
    )
    return medians[0][0] if medians else None


def unpivot_to_series(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``series`` (column index) and ``value`` (null unless finite).

    Grouping by the integer index is about twice as fast as grouping by the column name.
    """
    casts = ", ".join(f"double(`{name}`)" for name in columns)
    unpivoted_df = rows.selectExpr(
        *id_cols, f"posexplode(array({casts})) AS (series, value)"
    )
    return unpivoted_df.withColumn("value", finite_or_null("value"))
