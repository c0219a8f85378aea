"""Tests of tree predictions and Shapley values against brute-force results on random trees."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pytest
from numpy.testing import assert_allclose

from ridgepole.models import shapley
from ridgepole.models.trees import Trees

NUM_FEATURES = 5


def random_trees(seed: int, depths: list[int]) -> Trees:
    """Build unbalanced trees with repeated splits on the same feature and shuffled node order."""
    rng, nodes = np.random.default_rng(seed), []

    def grow(tree: int, node_no: int, depth: int) -> int:
        node = {
            "tree_no": tree,
            "node_no": node_no,
            "left_no": -1,
            "right_no": -1,
            "feature": -1,
        }
        node |= {"threshold": float(rng.integers(4)), "nulls_left": rng.random() < 0.5}
        node |= {"cover": rng.integers(1, 50), "value": rng.normal()}
        if depth:
            left, right = rng.permutation([depth - 1, rng.integers(min(depth, 4))])
            node |= {
                "left_no": 2 * node_no + 1,
                "right_no": 2 * node_no + 2,
                "value": 0.0,
            }
            node["feature"] = rng.integers(NUM_FEATURES - 1)
            node["cover"] = grow(tree, node["left_no"], left) + grow(
                tree, node["right_no"], right
            )
        nodes.append(node)
        return node["cover"]

    for tree, depth in enumerate(depths):
        grow(3 * tree, 0, depth)
    rng.shuffle(nodes)
    return Trees.from_nodes(
        **{name: np.array([node[name] for node in nodes]) for name in nodes[0]}
    )


def random_rows(seed: int, num_rows: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(
        [np.nan, -1, 0, 1, 2, 3], (num_rows, NUM_FEATURES)
    )


def next_node(trees: Trees, node: int, row: np.ndarray) -> int:
    value = row[trees.feature[node]]
    goes_left = (
        trees.nulls_left[node] if np.isnan(value) else value < trees.threshold[node]
    )
    return trees.left[node] if goes_left else trees.right[node]


def coalition_value(trees: Trees, row: np.ndarray, coalition: set[int]) -> float:
    def evaluate(node: int) -> float:
        if trees.feature[node] < 0:
            return trees.value[node]
        if trees.feature[node] in coalition:
            return evaluate(next_node(trees, node, row))
        return (
            sum(evaluate(c) * trees.cover[c] for c in trees.children(node))
            / trees.cover[node]
        )

    return sum(map(evaluate, trees.roots))


def shapley_value(trees: Trees, row: np.ndarray, feature: int) -> float:
    other_features = set(range(NUM_FEATURES)) - {feature}
    return sum(
        (
            coalition_value(trees, row, {feature, *subset})
            - coalition_value(trees, row, set(subset))
        )
        / (NUM_FEATURES * comb(NUM_FEATURES - 1, size))
        for size in range(NUM_FEATURES)
        for subset in combinations(other_features, size)
    )


def shapley_interaction(trees: Trees, row: np.ndarray, a: int, b: int) -> float:
    def marginal(*subset: int) -> float:
        return coalition_value(trees, row, {a, *subset}) - coalition_value(
            trees, row, set(subset)
        )

    return sum(
        (marginal(b, *subset) - marginal(*subset))
        / ((NUM_FEATURES - 1) * comb(NUM_FEATURES - 2, size))
        for size in range(NUM_FEATURES - 1)
        for subset in combinations(set(range(NUM_FEATURES)) - {a, b}, size)
    )


@pytest.mark.parametrize("seed", range(6))
def test_predictions_match_recursive_traversal(seed):
    trees = random_trees(seed, [0, 1, 4, 8, 9, 14, 25])
    rows = random_rows(seed, 400)
    predicted = trees.predict(rows)
    assert_allclose(
        predicted,
        [coalition_value(trees, row, set(range(NUM_FEATURES))) for row in rows],
    )
    assert trees.predict(rows[:1])[0] == predicted[0]


def test_predict_reaches_every_leaf_of_deep_unbalanced_tree():
    node_ids = np.arange(41)
    is_split = (node_ids % 2 == 0) & (node_ids < 40)
    trees = Trees.from_nodes(
        tree_no=0 * node_ids,
        node_no=node_ids,
        left_no=np.where(is_split, node_ids + 1, -1),
        right_no=np.where(is_split, node_ids + 2, -1),
        feature=np.where(is_split, 0, -1),
        threshold=node_ids / 2 + 1,
        nulls_left=node_ids == 30,
        cover=np.where(is_split, 21 - node_ids // 2, 1),
        value=node_ids // 2,
    )
    rows = np.array([*range(21), np.nan])[:, None]
    assert trees.predict(rows).tolist() == [*range(21), 15]


@pytest.mark.parametrize("tabulated_parts", [0, 4_096])
@pytest.mark.parametrize("seed", range(3))
def test_attributions_match_brute_force_shapley(monkeypatch, seed, tabulated_parts):
    monkeypatch.setattr(shapley, "_TABULATED_PARTS", tabulated_parts)
    trees = random_trees(seed, [0, 1, 3, 5, 11])
    rows = random_rows(seed, 12)
    explainer = shapley.TreeExplainer(trees)
    actual = explainer.attribute(rows, range(NUM_FEATURES))
    expected = [
        [shapley_value(trees, row, feature) for feature in range(NUM_FEATURES)]
        for row in rows
    ]
    assert_allclose(actual, expected, atol=1e-12)
    assert explainer.base_value == pytest.approx(coalition_value(trees, rows[0], set()))
    assert not actual[:, -1].any()
    assert (explainer.attribute(rows, [2, 0]) == actual[:, [2, 0]]).all()


@pytest.mark.parametrize("tabulated_parts", [0, 4_096])
@pytest.mark.parametrize("seed", range(3))
def test_interactions_match_brute_force_shapley(monkeypatch, seed, tabulated_parts):
    monkeypatch.setattr(shapley, "_TABULATED_PARTS", tabulated_parts)
    trees = random_trees(seed, [0, 1, 3, 5, 11])
    rows = random_rows(seed, 8)
    explainer = shapley.PairExplainer(trees)
    assert explainer.pairs == list(combinations(range(NUM_FEATURES - 1), 2))
    expected = [
        [shapley_interaction(trees, row, b, a) for a, b in explainer.pairs]
        for row in rows
    ]
    assert_allclose(explainer.interactions(rows), expected, atol=1e-12)


def test_stumps_have_no_interaction_pairs():
    assert shapley.PairExplainer(random_trees(0, [0, 1, 1, 1])).pairs == []


def test_quantiles_pool_samples_from_leaves_of_different_sizes():
    trees = random_trees(0, [0, 2, 3])
    rows = random_rows(0, 300)
    rng = np.random.default_rng(0)
    samples = rng.integers(100, size=(len(trees.feature), 10)).astype(float)
    samples[np.arange(10) >= rng.integers(1, 11, (len(samples), 1))] = np.nan
    actual = replace(trees, samples=samples).quantiles(rows, [0.05, 0.5, 0.95])
    for leaves, quantiles in zip(zip(*trees.leaves(rows)), actual):
        pooled = sorted(
            value for value in samples[list(leaves)].ravel() if not np.isnan(value)
        )
        assert list(quantiles) == [
            pooled[-(-pct * len(pooled) // 100) - 1] for pct in (5, 50, 95)
        ]
