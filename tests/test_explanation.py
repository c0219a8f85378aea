"""Tests for sampled feature importance, interactions and explanations of other bundle types."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from ridgepole.models.linear import LinearModel
from ridgepole.models.shapley import PairExplainer
from ridgepole.models.trees import Trees
from ridgepole.operators import interactions
from ridgepole.operators.scoring import estimate
from ridgepole.queries.common import load_sales
from ridgepole.queries.explanation import (
    approx_attribution_importance,
    feature_interactions,
)
from ridgepole.queries.explanation_sql import EXPLAIN_MODEL
from ridgepole.sources.bundles import load_bundle
from tests.samples import houses


def test_joint_area_and_quality_effect_yields_one_interaction(spark, small_dir):
    bundle = load_bundle(spark, small_dir, "compact")
    area, quality = map(
        list(bundle.encoder.features).index, ("gr_liv_area", "overall_qual")
    )
    tree_model = Trees.from_nodes(
        tree_no=[0] * 5,
        node_no=range(5),
        left_no=[1, -1, 3, -1, -1],
        right_no=[2, -1, 4, -1, -1],
        feature=[area, -1, quality, -1, -1],
        threshold=[2_000, 0, 7, 0, 0],
        nulls_left=[True] * 5,
        cover=[8, 4, 4, 3, 1],
        value=[0, 0, 0, 0, 8.0],
    )
    large = {"gr_liv_area": 3_000}
    encoded_df = bundle.encoder.encode(
        houses(spark, {}, large, large, large | {"overall_qual": 9})
    )

    def collect_ranking(model, df=encoded_df) -> list:
        model_bundle = replace(bundle, submodels={"point": model})
        return interactions.rank_interactions(df, model_bundle).collect()

    # The per-row interactions, 8 * (is_large - 1/2) * (is_high_quality - 1/4), are 1, -1, -1, 3.
    assert collect_ranking(tree_model) == [
        ("overall_qual", "gr_liv_area", 1, 1.5, 0.5, 4)
    ]
    assert collect_ranking(tree_model, encoded_df.limit(0)) == []
    assert (
        collect_ranking(LinearModel(*np.ones((2, len(bundle.encoder.features))), 0.0))
        == []
    )


def test_interactions_aggregate_across_tasks_and_slices(
    spark, awkward_dir, monkeypatch
):
    bundle = load_bundle(spark, awkward_dir, "booster")
    explainer = PairExplainer(bundle.mean_model)
    feature_names = bundle.encoder.features
    inputs = bundle.encoder.encode(load_sales(spark, awkward_dir)).toArrow()["inputs"]
    exact = explainer.interactions(
        bundle.encoder.layout.expand(inputs.combine_chunks())
    )
    order = np.argsort(-np.abs(exact).mean(axis=0).round(9), kind="stable")

    monkeypatch.setattr(interactions, "_CELLS_PER_SLICE", 50 * len(order))
    result = (
        feature_interactions(spark, awkward_dir)
        .toPandas()
        .sort_values("interaction_rank")
    )
    expected = [
        (feature_names[a], feature_names[b])
        for a, b in np.array(explainer.pairs)[order]
    ]
    assert list(zip(result.feature_a, result.feature_b)) == expected
    assert list(result.interaction_rank) == list(range(1, len(order) + 1))
    assert set(result.houses) == {len(exact)}
    assert_allclose(
        result.mean_abs_interaction, np.abs(exact).mean(axis=0)[order], atol=1e-12
    )
    assert_allclose(result.mean_interaction, exact.mean(axis=0)[order], atol=1e-12)
