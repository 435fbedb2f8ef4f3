"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from riskwatch.functions.values import alias_columns, total
from riskwatch.session import materialize

BROADCAST_BYTES = 32 * 2**20

# Estimated fixed size per field, including null bitmap and padding overhead.
_FIELD_BYTES = 16

# Maximum Bloom filter size in 64-bit words. Gives a 5% false positive rate at ten million keys.
FILTER_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal, as ``groupBy`` does."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare the one-row-per-key side of a join with a large, possibly skewed table.

    The lookup is materialized and its size estimated. If small, it is broadcast to avoid shuffling
    the large side. Otherwise both sides enter a sort-merge join directly from a shuffle, the only
    plan shape in which adaptive query execution splits a skewed partition across tasks.
    """
    lookup = materialize(df)
    size_bytes = lookup.agg(total(_estimate_row_bytes(lookup))).first()[0]
    return lookup.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size, erring high. Only nested values are serialized."""
    size_bytes = F.lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for i, field in enumerate(df.schema):
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += F.zeroifnull(F.octet_length(df[i]))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_bytes += F.zeroifnull(F.octet_length(F.to_json(df[i])))
    return size_bytes


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and definite non-matches.

    Only the possible matches need an exact join. The Bloom filter is bounded in size and broadcast,
    so ``rows`` is never shuffled, regardless of the number of keys.
    """
    if rows.select(key).dtypes != keys.select(key).dtypes:
        # Equal values of different types hash differently, so nothing can be ruled out.
        return rows, rows.limit(0)
    key_hash = f"xxhash64(`{key}`)"
    word_index = F.expr(f"({key_hash} >>> 18) % {FILTER_WORDS}")
    mask = F.expr(
        " | ".join(f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.isnotnull(key) & F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(cond).drop("_word", "_bits") for cond in (may_match, ~may_match)
    )


def with_group_totals(
    rows: DataFrame, group: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add simple group aggregates to each row without shuffling a whole group to one task."""
    rows = materialize(rows)
    if rows.rdd.getNumPartitions() == 1:
        group_window = Window.partitionBy(*group)
        return rows.withColumns(
            {name: expr.over(group_window) for name, expr in totals.items()}
        )
    if not group:
        return rows.withColumns(
            {name: rows.agg(expr).scalar() for name, expr in totals.items()}
        )
    return null_safe_join(
        rows,
        prepare_lookup_table(rows.groupBy(*group).agg(*alias_columns(totals))),
        group,
    )
