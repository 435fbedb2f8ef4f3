"""Tests for splitting and model fitting, using brute-force references and held-out accuracy."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskwatch.models.logistic import fit_indicators, fit_recalibration
from tests.builders import collect_by_key

INPUTS = ["x", "y", "kind"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(600):
        x = None if rng.random() < 0.1 else float(rng.integers(6))
        kind = [None, "a", "b", "c"][rng.integers(4)]
        margin = (2.5 if x is None or x < 2 else -2) + (kind == "b")
        target = int(rng.random() < 1 / (1 + math.exp(-margin)))
        rows.append({"x": x, "y": int(rng.integers(4)), "kind": kind, "target": target})
    return rows, spark.createDataFrame(rows, "x double, y int, kind string, target int")


def find_leaf(tree, row):
    node_id = 0
    while (node := tree[node_id]).feature is not None:
        value = row[node.feature]
        if value is None:
            node_id = node.missing_node
        else:
            matches = (
                value < node.threshold
                if node.category is None
                else value == node.category
            )
            node_id = node.yes_node if matches else node.no_node
    return node_id


def candidate_splits(rows):
    """Yield a boolean mask of the rows in the yes branch of each candidate split."""
    for feature in INPUTS:
        values = [row[feature] for row in rows]
        for level in set(values) - {None}:
            if isinstance(level, str):
                yield np.array([value == level for value in values])
            else:
                for default_yes in (False, True):
                    yield np.array(
                        [default_yes if v is None else v < level for v in values]
                    )


def sequential_fit(rows, settings):
    """Run reference gradient boosting, yielding a {row indices: leaf value} dict per tree."""
    labels = np.array([row["target"] for row in rows])
    margins = np.zeros(len(rows))
    weights = np.where(labels, (1 - labels).sum() / labels.sum(), 1)
    split_masks = list(candidate_splits(rows))

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    def grow_tree(mask, depth):
        splits = [(mask & yes_mask, mask & ~yes_mask) for yes_mask in split_masks]
        splits = [
            split
            for split in splits
            if all(hessian[child].sum() >= 1 for child in split)
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if depth and sum(map(score_node, best_split)) > score_node(mask) + 1e-6:
            return grow_tree(best_split[0], depth - 1) | grow_tree(
                best_split[1], depth - 1
            )
        newton_step = -gradient[mask].sum() / (hessian[mask].sum() + 1)
        return {tuple(np.flatnonzero(mask)): settings.learning_rate * newton_step}

    for _ in range(settings.rounds):
        probs = 1 / (1 + np.exp(-margins))
        gradient, hessian = weights * (probs - labels), weights * probs * (1 - probs)
        tree = grow_tree(np.ones(len(rows), bool), settings.depth)
        for row_indices, leaf_value in tree.items():
            margins[list(row_indices)] += leaf_value
        yield tree


def indicator_weights(spark, contingency_table):
    rows = [
        (a, b, label)
        for (a, b), label_counts in contingency_table.items()
        for label in (0, 1)
        for _ in range(label_counts[label])
    ]
    df = spark.createDataFrame(rows, "a int, b int, target int")
    terms = {"intercept": F.lit(True), "a": F.col("a") == 1, "b": F.col("b") == 1}
    return collect_by_key(fit_indicators(df, terms), "term", "weight")


def test_indicator_weights_match_log_odds_ratios(spark):
    weights = indicator_weights(
        spark, {(0, None): (30, 10), (1, 0): (10, 10), (0, 1): (5, 20)}
    )
    expected = {"intercept": math.log(1 / 3), "a": math.log(3), "b": math.log(12)}
    assert weights == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param({}, id="no rows"),
        pytest.param({(0, 0): (9, 3), (1, 0): (4, 4)}, id="term never occurs"),
        pytest.param({(0, 0): (9, 3), (1, 1): (4, 4)}, id="terms coincide"),
        pytest.param(
            {(0, 0): (9, 3), (1, 0): (4, 4), (0, 1): (0, 1)}, id="one term separates"
        ),
        pytest.param(
            {(0, 0): (3, 3), (1, 1): (2, 2), (1, 0): (0, 5), (0, 1): (5, 0)},
            id="two do",
        ),
    ],
)
def test_indicator_weights_are_null_without_unique_finite_optimum(spark, cells):
    assert indicator_weights(spark, cells) == {"intercept": None, "a": None, "b": None}


def test_recalibration_solves_likelihood_equations_per_group(spark):
    rng = np.random.default_rng(4)
    scores = rng.uniform(0.01, 0.99, 800).tolist()
    rows = [
        (g, p, int(rng.random() < p**power))
        for g, power in (("a", 2), (None, 0.5))
        for p in scores
    ]
    rows += [
        ("apart", 0.2, 0),
        ("apart", 0.4, 0),
        ("apart", 0.4, 1),
        ("one class", 0.3, 1),
    ]
    df = spark.createDataFrame(rows, "g string, p double, label int")
    fits = collect_by_key(fit_recalibration(df, ["g"], F.col("p")), "g")
    assert (
        tuple(fits["apart"]) == ("apart", 3, None, None)
        and fits["one class"].slope is None
    )
    for group in ("a", None):
        p, labels = np.array([row[1:] for row in rows if row[0] == group]).T
        logits = np.log(p / (1 - p))
        residuals = labels - 1 / (
            1 + np.exp(-fits[group].intercept - fits[group].slope * logits)
        )
        assert [residuals.sum(), residuals @ logits] == pytest.approx([0, 0], abs=1e-8)
