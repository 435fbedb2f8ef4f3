"""Test per-subtree attribution lookups against brute-force Shapley values."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwatch.models import shapley
from riskwatch.models.trees import Node

FEATURE_NAMES = ["a", "b", "c"]


def full_tree(depth):
    rng = np.random.default_rng(depth)
    first_leaf = 2**depth - 1
    tree = [
        Node(cover=rng.uniform(1, 9), leaf_value=rng.normal())
        for _ in range(2 * first_leaf + 1)
    ]
    for node_id in reversed(range(first_leaf)):
        yes_id = 2 * node_id + 1
        no_id = 2 * node_id + 2
        feature = FEATURE_NAMES[rng.integers(3)]
        cover = tree[yes_id].cover + tree[no_id].cover
        tree[node_id] = Node(
            feature,
            rng.random(),
            None,
            yes_id,
            no_id,
            yes_id + node_id % 2,
            cover=cover,
        )
    return tree


def expected_tree_value(tree, known_features, node_id=0):
    node = tree[node_id]
    if node.feature is None:
        return node.leaf_value
    if node.feature not in known_features:
        children = (node.yes_node, node.no_node)
        return (
            sum(
                tree[child].cover * expected_tree_value(tree, known_features, child)
                for child in children
            )
            / node.cover
        )
    if (value := known_features[node.feature]) is None:
        return expected_tree_value(tree, known_features, node.missing_node)
    return expected_tree_value(
        tree, known_features, node.yes_node if value < node.threshold else node.no_node
    )


def test_sixteen_leaf_tree_splits_into_two_subtrees():
    assert [
        len(subtree.splits) for subtree in shapley._iter_subtrees(full_tree(4))
    ] == [8, 8]


def test_attributions_match_exact_shapley_values_for_shallow_and_deep_trees(spark):
    trees = [full_tree(depth) for depth in (0, 1, 4, 5, 9)]
    rows = [*np.random.default_rng(1).random((6, 3)).tolist(), [None, 0.5, None]]
    attributions = shapley.attributions(
        trees, {name: F.col(name) for name in FEATURE_NAMES}
    )
    for row in (
        spark.createDataFrame(rows, FEATURE_NAMES)
        .withColumn("found", attributions)
        .collect()
    ):
        expected = dict.fromkeys(FEATURE_NAMES, 0)
        for order in permutations(FEATURE_NAMES):
            coalitions = [
                {name: row[name] for name in order[:size]} for size in range(4)
            ]
            contributions = np.diff(
                [
                    sum(expected_tree_value(tree, coalition) for tree in trees)
                    for coalition in coalitions
                ]
            )
            for name, contribution in zip(order, contributions, strict=True):
                expected[name] += contribution / 6
        assert row.found == pytest.approx(list(expected.values()), abs=1e-12)
