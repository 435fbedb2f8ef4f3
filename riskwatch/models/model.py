"""A fitted loan default model: scoring, feature attribution and persistence."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskwatch import policy
from riskwatch.errors import MissingInputError, RiskwatchError
from riskwatch.functions.metrics import sigmoid
from riskwatch.functions.values import missing_to_null
from riskwatch.models import shapley
from riskwatch.models.trees import Node, Tree, split_features, staged_margins
from riskwatch.operators.encoding import (
    ENCODED_FEATURES,
    model_input_name,
    apply_label_encoding,
)
from riskwatch.operators.features import validate_features
from riskwatch.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LEAKAGE_COLUMNS,
    NUMERIC_FEATURES,
    TREE_NODES_TYPE,
)
from riskwatch.session import create_small_dataframe
from riskwatch.sources.storage import Location

# The model is serialised to every task, so its size is checked on load.
MAX_MODEL_NODES = 1_000_000

FEATURE_LISTS = {
    "numeric_features": NUMERIC_FEATURES,
    "categorical_features": CATEGORICAL_FEATURES,
    "leakage_columns": LEAKAGE_COLUMNS,
}


@dataclass(frozen=True)
class Model:
    """A tree ensemble whose leaf values sum to a row's margin.

    The margin is the log-odds of default or, if ``log_odds`` is false, the probability itself.
    If ``classes`` is set, it maps categories to the integer codes that the trees split on.
    ``tree_numbers`` holds each tree's boosting round in ascending order and defaults to 1, 2, ...
    """

    trees: Sequence[Tree]
    version: str = "unregistered"
    features: Sequence[str] = FEATURES
    log_odds: bool = True
    classes: DataFrame | None = None
    tree_numbers: Sequence[int] = ()
    classifier: str | None = None
    seed: int | None = None

    @property
    def rounds(self) -> Sequence[int]:
        """The boosting round of each tree."""
        return self.tree_numbers or range(1, len(self.trees) + 1)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The columns that the trees may split on, one for each of the standard features."""
        return (
            FEATURES if self.classes is None else (*NUMERIC_FEATURES, *ENCODED_FEATURES)
        )

    def _prepared(
        self, rows: DataFrame, names: Sequence[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        if self.classes is not None:
            rows = apply_label_encoding(rows, self.classes)
        validate_features(rows, names)
        dtypes = {name.lower(): dtype for name, dtype in rows.dtypes}
        return rows, {
            name: missing_to_null(name, dtypes.get(name, "double")) for name in names
        }

    def with_margins(self, rows: DataFrame, rounds: Sequence[int]) -> DataFrame:
        """Add a ``margins`` array with the cumulative margin after each round in ``rounds``."""
        prepared, inputs = self._prepared(
            rows, split_features(self.trees) or self.inputs[:1]
        )
        tree_counts = [bisect_right(self.rounds, round_no) for round_no in rounds]
        margins = staged_margins(self.trees, inputs, tree_counts)
        return prepared.select(*rows.columns, margins.alias("margins"))

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the unrounded probability of default."""
        margin = F.get("margins", 0)
        with_margin = self.with_margins(rows, self.rounds[-1:])
        probability = sigmoid(margin) if self.log_odds else F.least(margin, F.lit(1.0))
        return with_margin.withColumn(name, probability).drop("margins")

    def explain(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one ``attribution`` per input row and ``feature``.

        A row's attributions plus ``base_margin`` sum to its margin.
        """
        prepared, inputs = self._prepared(rows, self.inputs)
        explained = prepared.select(
            *keep, shapley.attributions(self.trees, inputs).alias("values")
        )
        return explained.select(
            *keep, F.posexplode("values").alias("at", "attribution")
        ).select(
            *keep,
            F.get(F.lit(list(FEATURES)), "at").alias("feature"),
            "attribution",
            F.lit(shapley.expected_margin(self.trees)).alias("base_margin"),
        )

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame with ``tree_no`` and ``nodes`` columns."""
        records = (
            {"tree_no": tree_no, "nodes": [node._asdict() for node in tree]}
            for tree_no, tree in zip(self.rounds, self.trees, strict=True)
        )
        return create_small_dataframe(
            spark, records, {"tree_no": "int", "nodes": TREE_NODES_TYPE}
        ).coalesce(1)

    def save(self, model_dir: Location) -> None:
        """Write all scoring artifacts. The metadata is written last, as a completion marker."""
        (model_dir / "trees").write_table(self.tree_table(model_dir.spark))
        if self.classes is not None:
            (model_dir / "classes").write_table(self.classes)
        metadata = {
            "version": self.version,
            "classifier": self.classifier,
            "random_seed": self.seed,
            "features": list(self.features),
            **FEATURE_LISTS,
            "input_order": list(self.inputs),
            "threshold": policy.DEFAULT_THRESHOLD,
            "log_odds": self.log_odds,
            "trained_on": policy.TRAINING_RULE,
        }
        (model_dir / "model.json").write_json(metadata)

    @classmethod
    def load(cls, model_dir: Location) -> Model:
        """Load a model written by :meth:`save`."""
        if not (model_dir / "model.json").exists():
            raise MissingInputError(f"No saved model in {model_dir}")
        metadata = (model_dir / "model.json").read_json()
        classes_dir = model_dir / "classes"
        return cls.from_tree_table(
            (model_dir / "trees").read_table(),
            version=metadata["version"],
            features=tuple(metadata["features"]),
            log_odds=metadata["log_odds"],
            classifier=metadata.get("classifier"),
            seed=metadata.get("random_seed"),
            classes=classes_dir.read_table() if classes_dir.exists() else None,
        )

    @classmethod
    def from_tree_table(cls, tree_table: DataFrame, **kwargs: Any) -> Model:
        """Build a model from ``tree_no`` and ``nodes``; raise if it exceeds ``MAX_MODEL_NODES``."""
        rows = tree_table.withColumn("tree", F.monotonically_increasing_id())
        nodes = rows.select(
            "tree_no", "tree", F.posexplode("nodes").alias("at", "node")
        )
        table = (
            nodes.select("*", "node.*")
            .drop("node")
            .limit(MAX_MODEL_NODES + 1)
            .toArrow()
        )
        if table.num_rows > MAX_MODEL_NODES:
            raise RiskwatchError(f"The model has more than {MAX_MODEL_NODES} nodes")
        ordered = table.sort_by(
            [(name, "ascending") for name in ("tree_no", "tree", "at")]
        )
        columns = ordered.select(["tree_no", "at", *Node._fields]).to_pydict()
        tree_numbers, trees = [], []
        for tree_no, node_idx, *fields in zip(*columns.values(), strict=True):
            if node_idx == 0:
                tree_numbers.append(tree_no)
                trees.append([])
            trees[-1].append(Node(*fields))
        return cls(trees, tree_numbers=tree_numbers, **kwargs)


def top_importances(tree_table: DataFrame, count: int = 20) -> DataFrame:
    """Return one model's top inputs by mean split gain, normalised to sum to 1 over all inputs."""
    splits = tree_table.select(F.inline("nodes")).filter(F.isnotnull("feature"))
    inputs = splits.groupBy(model_input_name().alias("input_name")).agg(
        F.count("*").alias("split_count"), F.avg("gain").alias("gain")
    )
    # Unpartitioned windows are safe here: there is only one row per model input.
    return inputs.select(
        "input_name",
        F.row_number()
        .over(Window.orderBy(F.desc("gain"), "input_name"))
        .alias("importance_rank"),
        "split_count",
        F.try_divide("gain", F.sum("gain").over(Window.partitionBy())).alias(
            "importance"
        ),
    ).filter(F.col("importance_rank") <= count)


def summarize_attributions(attributions: DataFrame) -> DataFrame:
    """Return attribution statistics per feature, ranked by mean absolute attribution."""
    # An unpartitioned window is safe here: there is only one row per feature.
    impact_window = Window.orderBy(F.desc("mean_absolute"), "feature")
    return (
        attributions.groupBy("feature")
        .agg(
            F.avg(F.abs("attribution")).alias("mean_absolute"),
            F.avg("attribution").alias("mean_attribution"),
            F.min("attribution").alias("min_attribution"),
            F.max("attribution").alias("max_attribution"),
        )
        .withColumn("impact_rank", F.row_number().over(impact_window))
    )
