"""Running totals and row numbers within groups of any size.

A standard window shuffles a whole group to one task. These operators instead split rows into range
partitions of roughly equal size, regardless of group boundaries. Each partition is scanned
independently and offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwatch.functions.values import ColumnOrName
from riskwatch.session import materialize

COPIES_PER_BATCH = 50_000


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running total ``NAME_through`` and a group total ``NAME_total`` for each of ``values``.

    Running totals follow ``order_cols`` within each group and include the current row. Rows with
    equal sort keys stay in one partition, so aggregate or salt heavily repeated keys first.
    """
    # Range boundaries are sampled; checkpoint so both reads below see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_cols = {f"{name}_through": value for name, value in values.items()}
    total_cols = {f"{name}_total": f"{name}_through" for name in values}
    values_df = partitioned.withColumns(running_cols)
    group_window = Window.partitionBy(*group_cols)

    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions == 1:
        running_window = group_window.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, 0
        )
        sums = {
            name: F.sum(value).over(group_window) for name, value in total_cols.items()
        }
        sums |= {name: F.sum(name).over(running_window) for name in running_cols}
        return values_df.withColumns(sums).drop("_range")

    # Build one offset row per group and partition, which sorts ahead of the data rows.
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        values_df.groupBy(*group_cols, "_range")
        .agg(*[F.sum(name).alias(name) for name in running_cols])
        .select(
            *group_cols,
            "_range",
            F.lit(True).alias("_opening"),
            *[F.sum(name).over(preceding_window).alias(name) for name in running_cols],
            *[
                F.sum(value).over(group_window).alias(name)
                for name, value in total_cols.items()
            ],
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(F.desc_nulls_last("_opening"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.first(name).over(running_window) for name in total_cols}
    sums |= {name: F.sum(name).over(running_window) for name in running_cols}
    return (
        values_df.unionByName(offsets, allowMissingColumns=True)
        .repartitionById(num_partitions, "_range")
        .withColumns(sums)
        .filter(F.isnull("_opening"))
        .drop("_range", "_opening")
    )


def with_rank(
    df: DataFrame,
    order_cols: Sequence[ColumnOrName],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint rank within each group. Expects unique sort keys within a group."""
    ranked = with_running_totals(df, group_cols, order_cols, {output_col: F.lit(1)})
    return ranked.withColumnRenamed(f"{output_col}_through", output_col).drop(
        f"{output_col}_total"
    )


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[ColumnOrName],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_rank`, but allow any number of duplicates and number each separately.

    Rows are salted with their source partition ID to spread duplicates across range partitions.
    """
    salted = materialize(df.withColumn("_origin", F.spark_partition_id()))
    return with_rank(salted, [*order_cols, "_origin"], output_col, group_cols).drop(
        "_origin"
    )


def explode_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, with a 1-based bigint index in ``output_col``.

    Rows with large counts are first split into batches and repartitioned to avoid task skew.
    """
    needs_batching = F.col(count_col) > COPIES_PER_BATCH
    batch_starts = F.explode(F.sequence(F.lit(1), count_col, F.lit(COPIES_PER_BATCH)))
    batch_end = F.least(count_col, F.col(output_col) + COPIES_PER_BATCH - 1)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unbatched = df.filter(~needs_batching & (F.col(count_col) > 0)).withColumn(
        output_col, F.lit(1).cast("bigint")
    )
    batched = (
        df.filter(needs_batching)
        .withColumn(output_col, batch_starts)
        .repartition(num_partitions)
    )
    return (
        unbatched.union(batched)
        .withColumn(output_col, F.explode(F.sequence(output_col, batch_end)))
        .drop(count_col)
    )
