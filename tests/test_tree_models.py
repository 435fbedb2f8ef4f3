"""Test tree model scoring and feature attributions against row-by-row reference implementations."""

import gc
import itertools
import math
import weakref
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from riskwatch.errors import RiskwatchError
from riskwatch.models import model as model_module
from riskwatch.models.model import Model
from riskwatch.models.trees import Node, add_leaf_values, make_split_evaluator
from riskwatch.plans import scoring
from riskwatch.plans.applications import score_application_requests, score_attributions
from riskwatch.schema import FEATURE_COLUMNS, FEATURES
from riskwatch.session import create_small_dataframe
from riskwatch.sources.registry import serving_model
from riskwatch.sources.storage import Location
from tests.builders import (
    APPLICANT,
    TREES,
    finished_runs,
    collect_by_key,
    make_loan,
    pending_loan,
    make_registry_tables,
)

FEATURE_VALUES = {
    "age": [20, 30, 40, None],
    "total_income": [1.5, 2.5, 3.5, math.nan, -math.inf],
    "gender": ["Male", "Female", "male", None],
    "channel": ["ONLINE", "", None],
}


def random_tree(rng, max_depth):
    nodes = []

    def build_subtree(remaining_depth):
        node_id = len(nodes)
        nodes.append(Node(cover=rng.uniform(1, 9), leaf_value=rng.normal()))
        if remaining_depth and rng.random() < 0.95:
            feature = str(rng.choice(list(FEATURE_VALUES)))
            value = FEATURE_VALUES[feature][rng.integers(2)]
            split = (None, value) if isinstance(value, str) else (float(value), None)
            yes_id = build_subtree(remaining_depth - 1)
            no_id = build_subtree(remaining_depth - 1)
            cover = nodes[yes_id].cover + nodes[no_id].cover
            nodes[node_id] = Node(
                feature,
                *split,
                yes_id,
                no_id,
                (yes_id, no_id)[rng.integers(2)],
                1.0,
                cover,
            )
        return node_id

    build_subtree(max_depth)
    return nodes


def expected_tree_value(tree, row, known_features, node_id=0):
    node = tree[node_id]
    if node.feature is None:
        return node.leaf_value
    if node.feature not in known_features:
        children = (node.yes_node, node.no_node)
        return (
            sum(
                tree[c].cover * expected_tree_value(tree, row, known_features, c)
                for c in children
            )
            / node.cover
        )
    value = row[node.feature]
    if value is None or (isinstance(value, float) and not math.isfinite(value)):
        return expected_tree_value(tree, row, known_features, node.missing_node)
    matches_split = (
        value < node.threshold if node.category is None else value == node.category
    )
    return expected_tree_value(
        tree, row, known_features, node.yes_node if matches_split else node.no_node
    )


@pytest.fixture(scope="module")
def forest(spark):
    rng = np.random.default_rng(11)
    trees = [random_tree(rng, depth) for depth in (0, 1, 3, 5, 8)]
    rows = [
        {
            **APPLICANT,
            "id": row_id,
            **{k: v[rng.integers(len(v))] for k, v in FEATURE_VALUES.items()},
        }
        for row_id in range(25)
    ]
    df = create_small_dataframe(spark, rows, {"id": "int", **FEATURE_COLUMNS})
    return Model(trees), rows, df


def test_margins_match_row_by_row_tree_traversal(forest):
    model, rows, df = forest
    actual = collect_by_key(model.with_margins(df, [2, 5]), "id", "margins")
    for row in rows:
        leaf_values = [
            expected_tree_value(tree, row, FEATURE_VALUES) for tree in model.trees
        ]
        assert actual[row["id"]] == pytest.approx(
            [sum(leaf_values[:2]), sum(leaf_values)]
        )


def test_scored_batch_is_freed_without_garbage_collection():
    stump = [
        Node("age", 30.0, None, 1, 2, 1),
        Node(leaf_value=1.0),
        Node(leaf_value=2.0),
    ]
    gc.disable()
    try:
        evaluate_split = make_split_evaluator({"age": pa.array([20, 40, None])})
        mask_ref = weakref.ref(evaluate_split(stump[0]))
        assert add_leaf_values(np.zeros(3), [stump], evaluate_split).tolist() == [
            1,
            2,
            1,
        ]
        del evaluate_split
        assert mask_ref() is None
    finally:
        gc.enable()


def test_attributions_match_brute_force_shapley_values(forest):
    model, rows, df = forest
    actual = {(r.id, r.feature): r for r in model.explain(df, ["id"]).collect()}
    permutations = list(itertools.permutations(FEATURE_VALUES))
    subsets = {
        frozenset(order[:size])
        for order in permutations
        for size in range(len(FEATURE_VALUES) + 1)
    }
    for row in rows:
        subset_margins = {
            subset: sum(expected_tree_value(t, row, subset) for t in model.trees)
            for subset in subsets
        }
        expected = dict.fromkeys(FEATURES, 0.0)
        for order, i in itertools.product(permutations, range(len(FEATURE_VALUES))):
            contribution = (
                subset_margins[frozenset(order[: i + 1])]
                - subset_margins[frozenset(order[:i])]
            )
            expected[order[i]] += contribution / len(permutations)
        assert {f: actual[row["id"], f].attribution for f in FEATURES} == pytest.approx(
            expected
        )
        assert actual[row["id"], "age"].base_margin == pytest.approx(
            subset_margins[frozenset()]
        )


def test_stored_model_attributions_reconstruct_scores(spark, small_tables):
    margins = {}
    for row in score_attributions(spark, small_tables).collect():
        margins[row.request_id] = (
            margins.get(row.request_id, row.base_margin) + row.attribution
        )
    scored_df = score_application_requests(spark, small_tables)
    scores = {
        request_id: 1 / (1 + math.exp(-margin))
        for request_id, margin in margins.items()
    }
    assert scores == pytest.approx(
        collect_by_key(scored_df, "request_id", "default_probability"), abs=5e-5
    )


def test_attribution_summary_ranks_features_by_mean_absolute_attribution(spark, source):
    loans = [
        pending_loan("a"),
        pending_loan("b", has_existing_loan="Yes"),
        make_loan("matured"),
    ]
    summary = collect_by_key(
        scoring.attribution_summary(
            spark, source(loans=loans, **make_registry_tables())
        ),
        "feature",
    )
    assert tuple(summary["has_existing_loan"])[1:] == pytest.approx(
        (0.75, 0.3, -0.45, 1.05, 1)
    )
    assert tuple(summary["loan_to_income_ratio"])[1:] == pytest.approx(
        (0.4, -0.4, -0.4, -0.4, 2)
    )
    assert (summary["age"].mean_absolute, summary["age"].impact_rank) == (0.0, 3)


def test_model_save_load_round_trip(spark, forest, output):
    model_dir = Location(spark, str(output))
    forest[0].save(model_dir)
    assert Model.load(model_dir).trees == forest[0].trees


def test_serving_model_loads_all_trees_in_same_boosting_round(spark, source):
    tables = make_registry_tables()
    tables["model_trees"] = [{**tree, "tree_no": 1} for tree in tables["model_trees"]]
    assert serving_model(spark, source(**tables)).trees == TREES


def test_rejects_model_exceeding_node_limit(spark, source, monkeypatch):
    monkeypatch.setattr(model_module, "MAX_MODEL_NODES", 5)
    with pytest.raises(RiskwatchError, match="more than 5 nodes"):
        serving_model(spark, source(**make_registry_tables()))


def test_decisions_use_the_unrounded_score(spark, source):
    stump = [Node(cover=1.0, leaf_value=math.log(0.34996 / (1 - 0.34996)))]
    tables = source(loans=[pending_loan()], **make_registry_tables([stump]))
    row = scoring.batch_score_pending_loans(spark, tables).first()
    assert (row.default_probability, row.decision) == (0.35, "NEEDS_MANUAL_REVIEW")
    assert (row.model_version, row.expected_label_date) == (
        "default-risk_v1",
        date(2026, 9, 2),
    )


def test_scoring_falls_back_to_latest_100_loans_when_none_are_pending(spark, source):
    loans = [make_loan(f"A{i:03d}") for i in range(120)]
    loans += [
        make_loan("Z", loan_origination_date="2025-07-01"),
        make_loan("0", loan_origination_date="n/a"),
    ]
    scored_df = scoring.batch_score_pending_loans(
        spark, source(loans=loans, **make_registry_tables())
    )
    assert set(collect_by_key(scored_df, "loan_account_no")) == {
        "Z",
        *[f"A{i:03d}" for i in range(99)],
    }


def test_max_rows_scores_first_pending_accounts_without_replacing_latest_scores(
    spark, source, output
):
    tables = source(
        loans=[make_loan("A"), *map(pending_loan, ["D", None, "B", "C"])],
        **make_registry_tables(),
    )
    scoring.batch_score_pending_loans(spark, tables, output)
    scored_df = scoring.batch_score_pending_loans(spark, tables, output, max_rows=2)
    assert set(collect_by_key(scored_df, "loan_account_no")) == {"B", "C"}
    assert scoring.read_latest_batch_scores(spark, output).count() == 4


def test_failed_run_preserves_previous_scores(spark, source, output, monkeypatch):
    tables = source(loans=[pending_loan("first")], **make_registry_tables())
    scoring.batch_score_pending_loans(spark, tables, output)
    source(loans=[pending_loan("second")])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "write_json", lambda *_: 1 / 0)
        scoring.batch_score_pending_loans(spark, tables, output)
    assert scoring.read_latest_batch_scores(spark, output).count() == 1

    scoring.batch_score_pending_loans(spark, tables, output)
    assert scoring.read_latest_batch_scores(spark, output).count() == 2
    assert len(finished_runs(output / "batch_scores")) == 2
