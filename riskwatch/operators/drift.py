"""Feature drift metrics between a reference cohort and a current cohort.

Features are unpivoted and aggregated together, so adding features does not add scans.
Most metrics operate on *cells*: rows of ``feature``, ``cell`` (a decile bin or a category) and the
``reference`` and ``current`` counts. Values outside every bin are counted in a null cell.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwatch.functions.loans import is_matured
from riskwatch.functions.metrics import jensen_shannon_term, psi_status, psi_term
from riskwatch.functions.values import category, total
from riskwatch.operators.features import with_features
from riskwatch.operators.joins import (
    prepare_lookup_table,
    null_safe_join,
    with_group_totals,
)
from riskwatch.operators.quantiles import cumulative_distribution, quantile
from riskwatch.operators.selection import unpivot_to_series, exact_quantiles
from riskwatch.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from riskwatch.session import materialize, create_small_dataframe

SIDES = ("reference", "current")
DECILES = tuple(step / 10 for step in range(11))


def reference_cohort(loans: DataFrame) -> DataFrame:
    """Return the training population: matured loans, without imputing missing ratios."""
    return with_features(loans.filter(is_matured()))


def explode_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``feature``."""
    return df.withColumn("feature", F.explode(F.lit(list(features))))


def with_feature_names(df: DataFrame) -> DataFrame:
    """Replace each numeric feature's ``series`` index with its ``feature`` name."""
    return df.withColumn(
        "feature", F.get(F.lit(list(NUMERIC_FEATURES)), "series")
    ).drop("series")


def category_values(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the categorical features into ``feature`` and ``value`` columns."""
    return df.unpivot(list(id_cols), list(CATEGORICAL_FEATURES), "feature", "value")


def bin_edges(deciles: Column) -> Column:
    """Return the distinct deciles, or null if they define fewer than two bins."""
    edges = F.array_distinct(deciles)
    return F.when(F.size(edges) >= 3, edges)


def edge_table(
    spark: SparkSession, deciles: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Build a 12-row broadcast table of ``deciles`` and bin ``edges`` per numeric ``series``."""
    records = (
        {"series": i, "deciles": deciles.get(i, [])}
        for i in range(len(NUMERIC_FEATURES))
    )
    df = create_small_dataframe(
        spark, records, {"series": "int", "deciles": "array<double>"}
    )
    return F.broadcast(df.withColumn("edges", bin_edges(F.col("deciles"))))


def bin_number() -> Column:
    """Return the 1-based bin of ``value`` in ``edges``; only the last bin is right-inclusive."""
    cases = " ".join(
        f"WHEN value < get(edges, {n}) THEN {n}" for n in range(1, len(DECILES) - 1)
    )
    in_range = "value >= edges[0] AND value <= element_at(edges, -1)"
    return F.expr(f"if({in_range}, CASE {cases} ELSE size(edges) - 1 END, NULL)")


def count_cells(
    df: DataFrame, group_cols: Sequence[str], cell: Column | str
) -> DataFrame:
    """Sum the ``reference`` and ``current`` counts per group and cell."""
    cell_col = cell if isinstance(cell, str) else cell.alias("cell")
    return df.groupBy(*group_cols, cell_col).agg(
        *[total(side).alias(side) for side in SIDES]
    )


def binned_cells(df: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bin numeric values using the ``edges`` of their group and series, and count each cell."""
    group_cols = [*by, "series"]
    joined = null_safe_join(df, edges, group_cols) if by else df.join(edges, "series")
    # Materialize so Spark does not push later cell filters down to the individual values.
    cells = materialize(count_cells(joined, group_cols, bin_number()))
    return with_feature_names(cells.withColumn("cell", F.col("cell").cast("string")))


def with_shares(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each cohort's total over the group's non-null cells, and each cell's share of it."""
    totals = {
        f"{side}_total": F.expr(f"sum(if(cell IS NULL, 0, {side}))") for side in SIDES
    }
    shares = {
        f"{side}_share": F.expr(f"{side} / greatest({side}_total, 1)") for side in SIDES
    }
    return with_group_totals(cells, group_cols, totals).withColumns(shares)


def psi() -> Column:
    """Aggregate cell shares into the population stability index (PSI).

    The result is null if there are no bins or no current values. It is still computed when all
    current values fall outside the bins.
    """
    terms = F.when(F.isnotnull("cell"), psi_term("reference_share", "current_share"))
    return F.when((F.max("reference_total") > 0) & (F.sum("current") > 0), F.sum(terms))


def jensen_shannon() -> Column:
    """Aggregate cell shares into the Jensen-Shannon distance; null if either cohort is empty."""
    terms = F.when(
        F.isnotnull("cell"), jensen_shannon_term("reference_share", "current_share")
    )
    both_non_empty = (F.max("reference_total") > 0) & (F.max("current_total") > 0)
    return F.when(both_non_empty, F.sqrt(F.greatest(F.sum(terms), F.lit(0.0))))


def with_psi_status(
    sizes: DataFrame, cells: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``psi`` and ``status`` to ``sizes``, which lists each group's ``current_rows``."""
    psi_df = with_shares(cells, group_cols).groupBy(*group_cols).agg(psi().alias("psi"))
    joined = null_safe_join(sizes, psi_df, group_cols, "left")
    return joined.withColumn("status", psi_status("psi", "current_rows"))


def reference_edges() -> Column:
    """Aggregate a two-cohort distribution into bin edges at the reference deciles."""
    return bin_edges(
        F.array(*[quantile(probability, "reference") for probability in DECILES])
    )


class Cohorts:
    """A reference and a current cohort, compared overall or grouped by the ``by`` columns.

    Expensive results are computed lazily and cached for reuse across reports. Features missing
    from either cohort are listed in ``absent`` and treated as null in both.
    """

    def __init__(
        self, reference: DataFrame, current: DataFrame, by: Sequence[str] = ()
    ):
        shared = set(reference.columns) & set(current.columns)
        self.absent = [name for name in FEATURES if name not in shared]
        self.by = list(by)
        columns = list(by)
        for name in FEATURES:
            dtype = "double" if name in NUMERIC_FEATURES else "string"
            columns.append(
                f"try_cast({name if name in shared else 'NULL'} AS {dtype}) AS {name}"
            )
        self.rows = reference.selectExpr(
            *columns, "1 AS reference", "0 AS current"
        ).union(current.selectExpr(*columns, "0 AS reference", "1 AS current"))

    @property
    def sizes(self) -> DataFrame:
        """The current cohort's row count per group, as ``current_rows``."""
        current = self.rows.filter("current = 1")
        return current.groupBy(*self.by).agg(F.count("*").alias("current_rows"))

    @property
    def numbers(self) -> DataFrame:
        """Every non-null numeric ``value``, with its ``series`` index and cohort indicators."""
        return unpivot_to_series(
            self.rows, NUMERIC_FEATURES, [*self.by, *SIDES]
        ).filter("value IS NOT NULL")

    @cached_property
    def distributions(self) -> DataFrame:
        """Both cohorts' cumulative distributions per numeric series. Sorts distinct values."""
        group_cols = [*self.by, "series"]
        return materialize(
            cumulative_distribution(
                count_cells(self.numbers, group_cols, "value"), group_cols, SIDES
            )
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Both cohorts' counts of each categorical ``value``, including null."""
        values = category_values(self.rows, [*self.by, *SIDES])
        return materialize(count_cells(values, [*self.by, "feature"], "value"))

    @property
    def category_cells(self) -> DataFrame:
        """Cell counts for the categorical features, with null mapped to 'MISSING'."""
        present = self.categories.filter(~F.col("feature").isin(self.absent))
        return count_cells(present, [*self.by, "feature"], category("value"))

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> dict[str, dict[int, list[float]]]:
        """Compute exact quantiles per cohort and numeric series, across all groups."""
        reindexed = self.numbers.withColumn("series", F.expr("2 * series + current"))
        by_series = exact_quantiles(reindexed, probabilities)
        return {
            side: {i // 2: values for i, values in by_series.items() if i % 2 == parity}
            for parity, side in enumerate(SIDES)
        }

    def deciles(self) -> dict[int, list[float]]:
        """Compute exact reference deciles per numeric series, across all groups."""
        return exact_quantiles(self.numbers.filter("reference = 1"), DECILES)

    def numeric_cells(self) -> DataFrame:
        """Return numeric feature cell counts, binning each group at its own reference deciles."""
        if not self.by:
            return binned_cells(
                self.numbers, edge_table(self.rows.sparkSession, self.deciles())
            )
        edges = self.distributions.groupBy(*self.by, "series").agg(
            reference_edges().alias("edges")
        )
        return binned_cells(self.distributions, prepare_lookup_table(edges), self.by)


def count_feature_cells(
    df: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` and ``current`` values per feature and cell. Supports streaming input."""
    numeric_values = unpivot_to_series(df, NUMERIC_FEATURES, by).join(edges, "series")
    binned = with_feature_names(numeric_values).select(
        *by,
        "feature",
        bin_number().cast("string").alias("cell"),
        F.isnotnull("value").alias("known"),
    )
    categorical = category_values(df, by).select(
        *by, "feature", category("value"), F.lit(True)
    )
    return (
        binned.union(categorical)
        .groupBy(*by, "feature", "cell")
        .agg(F.count("*").alias("rows"), F.count_if("known").alias("current"))
    )


@dataclass(frozen=True)
class Baseline:
    """A reference cohort summarized as ``deciles`` and ``cells`` for reuse across periods."""

    deciles: Mapping[int, Sequence[float]]
    cells: DataFrame

    @classmethod
    def of(cls, reference: DataFrame) -> "Baseline":
        """Build a baseline from a reference cohort."""
        deciles = exact_quantiles(
            unpivot_to_series(reference, NUMERIC_FEATURES), DECILES
        )
        counts = count_feature_cells(
            reference, edge_table(reference.sparkSession, deciles)
        )
        return cls(
            deciles, counts.selectExpr("feature", "cell", "current AS reference")
        )

    def tally(self, current: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Count current rows in the baseline's bins."""
        return count_feature_cells(
            current, edge_table(current.sparkSession, self.deciles), by
        )

    def stability(self, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute ``current_rows``, ``psi`` and ``status`` per group and feature of ``counts``."""
        counts = materialize(counts)
        group_cols = [*by, "feature"]
        # Every row is counted once per feature, so any single feature gives the row count.
        row_count = total(F.when(F.col("feature") == FEATURES[0], F.col("rows")))
        sizes = explode_features(
            counts.groupBy(*by).agg(row_count.alias("current_rows")), FEATURES
        )
        expected = (
            self.cells.join(sizes.select(*group_cols), "feature") if by else self.cells
        )
        cells = count_cells(
            expected.unionByName(counts, allowMissingColumns=True), group_cols, "cell"
        )
        return with_psi_status(sizes, cells, group_cols)
