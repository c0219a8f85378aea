"""Tests that workers release each batch before the next, without relying on the cyclic GC."""

from __future__ import annotations

import gc
import weakref
from dataclasses import replace
from functools import partial

import numpy as np

from ridgepole.models.shapley import TreeExplainer
from ridgepole.operators.scoring import predict_each
from tests.test_trees import NUM_FEATURES, random_rows, random_trees


def count_retained_batches(predict_fn) -> int:
    batch_refs = []
    gc.disable()
    try:
        for seed in range(5):
            features = random_rows(seed, 50)
            batch_refs.append(weakref.ref(features))
            predict_fn(features)
            del features
        return sum(ref() is not None for ref in batch_refs)
    finally:
        gc.enable()


def test_prediction_releases_batches():
    assert count_retained_batches(random_trees(0, [0, 4, 4]).predict) == 0


def test_quantile_prediction_releases_batches():
    trees = random_trees(1, [9, 9])
    trees = replace(trees, samples=np.ones((len(trees.feature), 4)))
    assert count_retained_batches(partial(trees.quantiles, levels=[0.05, 0.95])) == 0


def test_prediction_with_attribution_releases_batches():
    explainer = TreeExplainer(trees := random_trees(2, [0, 4, 4]))
    assert (
        count_retained_batches(
            lambda x: (trees.predict(x), explainer.attribute(x, range(NUM_FEATURES)))
        )
        == 0
    )


def test_multi_model_prediction_releases_batches():
    assert (
        count_retained_batches(
            partial(predict_each, [random_trees(n, [3, 4]) for n in range(3)])
        )
        == 0
    )


def test_deep_tree_prediction_releases_batches():
    assert count_retained_batches(random_trees(3, [8, 14]).predict) == 0
