"""Exact Shapley attributions of a tree model's margin.

The value of a feature coalition is the expected leaf value when splits on its features follow the
row and all other splits take the cover-weighted average of their children. This is a sum over
leaves, where each term is a product with one factor per feature on the leaf's path: a 0/1 indicator
if the feature is in the coalition, otherwise its cover fraction. The Shapley values of a product
are integrals of polynomials (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.

The values depend only on which features' path conditions a row satisfies, so each leaf needs one
small lookup table. A subtree's leaf tables are summed for every combination of split decisions,
which reduces the work to one lookup per row, subtree and feature.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwatch.models.trees import Node, Tree, to_list_array, make_split_evaluator

_CACHED_TABLES = 2**14
_CACHED_SUBTREES = 2**12
_SPLITS_PER_SUBTREE = 8

# Maps each feature on a path to its cover fraction and a mask of the rows that satisfy its splits.
_Path = dict[str, tuple[float, np.ndarray]]


class _Subtree(NamedTuple):
    """A subtree reached from the root by the split decisions in ``way``.

    ``splits`` holds both its ancestor splits and its own.
    """

    tree: Tree
    way: tuple[bool, ...]
    splits: list[Node]


def _iter_subtrees(tree: Tree) -> Iterator[_Subtree]:
    """Yield the largest subtrees with at most ``_SPLITS_PER_SUBTREE`` splits, including ancestors.

    Leaves deeper than that limit are yielded individually.
    """
    stack = [(0, (), [])] if tree[0].feature is not None else []
    while stack:
        node_idx, prefix, ancestors = stack.pop()
        node = tree[node_idx]
        splits = [*ancestors]
        pending = [node_idx]
        while pending and len(splits) <= _SPLITS_PER_SUBTREE:
            if (current := tree[pending.pop()]).feature is not None:
                splits.append(current)
                pending += [current.yes_node, current.no_node]
        if len(splits) <= _SPLITS_PER_SUBTREE or node.feature is None:
            yield _Subtree(tree, prefix, splits)
        else:
            stack.append((node.yes_node, (*prefix, True), [*ancestors, node]))
            stack.append((node.no_node, (*prefix, False), [*ancestors, node]))


def _leaf_paths(
    tree: Tree, eval_split: Callable[[Node], np.ndarray], prefix: tuple[bool, ...] = ()
) -> Iterator[tuple[float, _Path]]:
    """Yield the value and path of each leaf whose split decisions start with ``prefix``."""
    stack: list[tuple[int, _Path, tuple[bool, ...]]] = [(0, {}, prefix)]
    while stack:
        node_idx, path, remaining = stack.pop()
        node = tree[node_idx]
        if node.feature is None:
            yield node.leaf_value, path
            continue
        share, satisfied = path.get(node.feature, (1.0, 1))
        is_yes = eval_split(node)
        for side, child, mask in (
            (True, node.yes_node, is_yes),
            (False, node.no_node, 1 - is_yes),
        ):
            if not remaining or remaining[0] == side:
                entry = (share * tree[child].cover / node.cover, satisfied & mask)
                stack.append((child, {**path, node.feature: entry}, remaining[1:]))


def _unit_leaf_table(shares: tuple[float, ...], quadrature: Callable) -> np.ndarray:
    """Compute a unit-valued leaf's Shapley values by path feature and satisfied-feature bitmask."""
    depth = len(shares)
    points, weights = quadrature(depth // 2 + 1)
    baseline = np.array(shares)[:, None]
    delta = (np.arange(2**depth) >> np.arange(depth)[:, None] & 1) - baseline
    factors = baseline[..., None] + delta[..., None] * (points + 1) / 2
    return delta * (factors.prod(axis=0) / factors @ weights) / 2


def _bit_patterns(masks: Sequence[np.ndarray]) -> np.ndarray:
    """Pack 0/1 masks into one integer per row, with the first mask as the least significant bit."""
    pattern = np.zeros(len(masks[0]), np.min_scalar_type(2 ** len(masks) - 1))
    for mask in reversed(masks):
        pattern += pattern + mask.view(np.uint8)
    return pattern.astype(np.intp)


def _add_leaf_attributions(
    totals: dict[str, np.ndarray],
    subtree: _Subtree,
    eval_split: Callable[[Node], np.ndarray],
    leaf_table: Callable[[tuple[float, ...]], np.ndarray],
) -> None:
    """Add the per-feature attributions of each leaf in the subtree to ``totals`` in place."""
    for value, path in _leaf_paths(subtree.tree, eval_split, subtree.way):
        shares, satisfied = zip(*path.values(), strict=True)
        patterns = _bit_patterns(satisfied)
        for name, values in zip(path, value * leaf_table(shares), strict=True):
            totals[name] += values.take(patterns, mode="wrap")


def _subtree_table(
    subtree: _Subtree, leaf_table: Callable[[tuple[float, ...]], np.ndarray]
) -> dict[str, np.ndarray]:
    """Build a subtree's attribution lookup table, indexed by feature and split-decision bitmask."""
    patterns = np.arange(2 ** len(subtree.splits))
    decisions = {
        node: (patterns >> i & 1).astype(np.int8)
        for i, node in enumerate(subtree.splits)
    }
    table = defaultdict(partial(np.zeros, len(patterns)))
    _add_leaf_attributions(table, subtree, decisions.get, leaf_table)
    return table


def expected_margin(trees: Sequence[Tree]) -> float:
    """Return the base value for the attributions: the expected margin when no feature is known."""
    return math.fsum(
        value * math.prod(share for share, _ in path.values())
        for tree in trees
        for value, path in _leaf_paths(tree, lambda node: 0)
    )


def attributions(trees: Sequence[Tree], inputs: Mapping[str, Column]) -> Column:
    """Return an array column with one attribution per input. Missing input values must be null."""
    names = list(inputs)

    @F.arrow_udf("array<double>")
    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        quadrature = lru_cache(np.polynomial.legendre.leggauss)
        unit_table = lru_cache(_CACHED_TABLES)(_unit_leaf_table)
        leaf_table = partial(unit_table, quadrature=quadrature)
        subtrees = [subtree for tree in trees for subtree in _iter_subtrees(tree)]
        get_table = lru_cache(_CACHED_SUBTREES)(
            lambda i: _subtree_table(subtrees[i], leaf_table)
        )
        for batch in batches:
            eval_split = make_split_evaluator(
                dict(zip(names, batch.flatten(), strict=True))
            )
            totals = {name: np.zeros(len(batch)) for name in names}
            for i, subtree in enumerate(subtrees):
                if len(subtree.splits) > _SPLITS_PER_SUBTREE:
                    _add_leaf_attributions(totals, subtree, eval_split, leaf_table)
                    continue
                patterns = _bit_patterns([eval_split(node) for node in subtree.splits])
                for name, values in get_table(i).items():
                    totals[name] += values.take(patterns, mode="wrap")
            yield to_list_array(np.array(list(totals.values())))

    row = F.struct(*[value.alias(name) for name, value in inputs.items()])
    return explain.asNondeterministic()(row)
