"""Tests for gradient boosting and random forest training on synthetic data with known targets."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark import SparkContext

from ridgepole.models import forest
from ridgepole.models.growth import BoosterSettings
from ridgepole.operators import scoring
from tests.samples import TOY_LAYOUT, make_toy_examples

ROWS = make_toy_examples(6_000)
FEATURES = TOY_LAYOUT.expand(ROWS["inputs"].combine_chunks())
TARGET = ROWS["target"].to_numpy()
SUBSAMPLED_SETTINGS = BoosterSettings(
    8, 0.3, 3, row_share=0.6, feature_share=0.8, l1_penalty=0.1
)


def greedy_tree_predictions(
    x: np.ndarray, residual: np.ndarray, depth: int, l1: float, l2: float
):
    """Return the predictions of a greedy tree built by exhaustive split search at each node."""

    def soft_threshold(mask: np.ndarray) -> float:
        return np.sign(residual[mask].sum()) * max(abs(residual[mask].sum()) - l1, 0)

    def gain(mask: np.ndarray) -> float:
        return soft_threshold(mask) ** 2 / (mask.sum() + l2)

    predictions = np.full(len(x), soft_threshold(np.ones(len(x), bool)) / (len(x) + l2))
    if depth:
        candidate_splits = (
            column < value for column in x.T for value in np.unique(column)[1:]
        )
        left_mask = max(candidate_splits, key=lambda mask: gain(mask) + gain(~mask))
        for mask in (left_mask, ~left_mask):
            predictions[mask] = greedy_tree_predictions(
                x[mask], residual[mask], depth - 1, l1, l2
            )
    return predictions


def test_oversized_model_is_rejected_before_broadcast(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_MODEL_BYTES", 10_000)
    with pytest.raises(ValueError, match="can be served"):
        scoring.prediction_column(spark, TOY_LAYOUT, np.ones(2_000).dot)


def test_forest_exceeding_node_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(forest, "MAX_NODES", 200)
    with forest.vector_rows(
        spark.createDataFrame(ROWS), TOY_LAYOUT, "target"
    ) as cached:
        with pytest.raises(ValueError, match="fewer or shallower trees"):
            forest.fit_forest(cached, forest.ForestSettings(2, None, 1, "0.8"))


def test_cross_validation_reuses_largest_forest_for_smaller_candidates(
    spark, monkeypatch
):
    candidates = [
        forest.ForestSettings(*size, 5, "1.0") for size in ((3, 2), (3, 5), (1, 5))
    ]
    with forest.vector_rows(
        spark.createDataFrame(ROWS), TOY_LAYOUT, "target"
    ) as cached:
        (standalone,) = forest.cross_validate_forests(cached, candidates[:1])
        calls, make_regressor = [], forest._regressor
        monkeypatch.setattr(
            forest, "_regressor", lambda s: calls.append(s) or make_regressor(s)
        )
        shallow, full, single_tree = forest.cross_validate_forests(cached, candidates)
    assert calls == [candidates[1]] * 3
    assert shallow == pytest.approx(standalone) and full < single_tree < shallow


def test_converted_forest_matches_mllib_regardless_of_row_order_and_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "_ROWS_PER_TASK", (1_000, 200_000))
    settings = forest.ForestSettings(3, 11, 2, "0.8")
    df = spark.createDataFrame(ROWS)
    with forest.vector_rows(df, TOY_LAYOUT, "target") as cached:
        mllib_df = (
            forest._regressor(settings).fit(cached.vectors).transform(cached.vectors)
        )
        expected = dict(mllib_df.select("label", "prediction").collect())
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    with forest.vector_rows(df.repartition(5), TOY_LAYOUT, "target") as cached:
        trees = forest.fit_forest(cached, settings)
    assert_allclose(
        trees.predict(FEATURES), [expected[label] for label in TARGET], atol=1e-12
    )
    is_split = trees.feature >= 0
    child_cover = trees.cover[trees.left] + trees.cover[trees.right]
    assert_array_equal(trees.cover[is_split], child_cover[is_split])
