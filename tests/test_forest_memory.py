"""Tests for cluster memory usage during random forest training."""

from __future__ import annotations

import threading
import time

from ridgepole.models import forest
from ridgepole.models.layout import FeatureLayout
from tests.samples import TOY_LAYOUT, make_toy_examples


def test_features_are_cached_once_as_sparse_vectors(spark):
    layout = FeatureLayout(60, (0, 1, 2), (tuple(range(3, 60)),))
    with forest.vector_rows(
        spark.createDataFrame(make_toy_examples(30)), layout, "target"
    ) as cached:
        assert cached.vectors.columns == ["fold", "label", "features"]
        assert all(len(row.features.values) <= 4 for row in cached.vectors.collect())


def test_fits_that_saturate_the_cluster_run_sequentially(spark):
    def fake_fit() -> int:
        time.sleep(0.3)
        return threading.get_ident()

    def count_threads(fold_size: int) -> int:
        vector_rows = forest.VectorRows(spark.range(1), TOY_LAYOUT, {0: fold_size})
        return len(set(vector_rows.run_fits([fake_fit] * 3)))

    assert count_threads(10**9) == 1 < count_threads(100)
