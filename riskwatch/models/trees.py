"""Decision trees in the model registry format, evaluated on Arrow batches in Spark tasks.

Hundreds of trees as SQL expressions generate too much code for the JVM to compile efficiently.
Instead, each distinct split is evaluated once per batch and the results are combined with
vectorised arithmetic, which avoids per-row branching.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Node(NamedTuple):
    """A split, or a leaf if ``feature`` is None. Children are indices into the tree's node list."""

    feature: str | None = None
    threshold: float | None = None
    category: str | None = None
    yes_node: int | None = None
    no_node: int | None = None
    missing_node: int | None = None
    gain: float | None = None
    cover: float | None = None
    leaf_value: float | None = None


Tree = Sequence[Node]


def split_features(trees: Sequence[Tree]) -> list[str]:
    """Return the sorted names of the features that the trees split on."""
    return sorted({node.feature for tree in trees for node in tree} - {None})


def make_split_evaluator(batch: Mapping[str, pa.Array]) -> Callable[[Node], np.ndarray]:
    """Return a function that maps a split to a 0/1 mask of the rows taking its yes branch."""

    @cache
    def get_numeric_values(feature: str) -> np.ndarray:
        return batch[feature].to_numpy(zero_copy_only=False).astype(float)

    @cache
    def encode_categories(feature: str) -> tuple[np.ndarray, dict[str, int]]:
        encoded = batch[feature].dictionary_encode()
        code_by_value = {
            value: code for code, value in enumerate(encoded.dictionary.to_pylist())
        }
        return encoded.indices.fill_null(-1).to_numpy(), code_by_value

    @cache
    def evaluate(
        feature: str, threshold: float, category: str | None, default_yes: bool
    ) -> np.ndarray:
        if category is not None:
            row_codes, code_by_value = encode_categories(feature)
            matches = row_codes == code_by_value.get(category, len(code_by_value))
            return (matches | (row_codes < 0) if default_yes else matches).view(np.int8)
        # Missing numeric values are NaN here, so both >= and < are false for them.
        values = get_numeric_values(feature)
        return (~(values >= threshold) if default_yes else values < threshold).view(
            np.int8
        )

    return lambda node: evaluate(
        node.feature, node.threshold, node.category, node.missing_node == node.yes_node
    )


def predict_leaf_indices(
    tree: Tree, eval_split: Callable[[Node], np.ndarray]
) -> np.ndarray:
    """Return the leaf index for each row, or a scalar if the tree is a single leaf."""
    return _traverse(tree, 0, eval_split, np.min_scalar_type(-len(tree)).type)


# A recursive closure would create a reference cycle that keeps each batch in memory.
def _traverse(
    tree: Tree, node_idx: int, eval_split: Callable[[Node], np.ndarray], dtype: type
) -> np.ndarray:
    node = tree[node_idx]
    if node.feature is None:
        return dtype(node_idx)
    no_leaf_idx = _traverse(tree, node.no_node, eval_split, dtype)
    leaf_idx = eval_split(node) * (
        _traverse(tree, node.yes_node, eval_split, dtype) - no_leaf_idx
    )
    leaf_idx += no_leaf_idx
    return leaf_idx


def add_leaf_values(
    margins: np.ndarray, trees: Sequence[Tree], eval_split: Callable[[Node], np.ndarray]
) -> np.ndarray:
    """Return a copy of ``margins`` with each row's leaf value from every tree added."""
    margins = margins.copy()
    for tree in trees:
        values = np.array([node.leaf_value or 0.0 for node in tree])
        margins += values.take(predict_leaf_indices(tree, eval_split), mode="wrap")
    return margins


def staged_margins(
    trees: Sequence[Tree], inputs: Mapping[str, Column], tree_counts: Sequence[int]
) -> Column:
    """Return an array column with the margin of the first n trees for each n in ``tree_counts``.

    ``tree_counts`` must be ascending. ``inputs`` maps feature names to columns, in which missing
    values must be null.
    """
    names = list(inputs)

    @F.arrow_udf("array<double>")
    def margins(*columns: pa.Array) -> pa.Array:
        eval_split = make_split_evaluator(dict(zip(names, columns, strict=True)))
        stages = [np.zeros(len(columns[0]))]
        for start, stop in zip([0, *tree_counts], tree_counts, strict=False):
            stages.append(add_leaf_values(stages[-1], trees[start:stop], eval_split))
        return to_list_array(np.array(stages[1:]))

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return margins.asNondeterministic()(*inputs.values())


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a ``(width, n_rows)`` matrix to an Arrow array of ``n_rows`` lists."""
    width, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )
