"""Tests for histogram construction and shared updates within a boosting pass."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_array_equal

from ridgepole.models import growth


def test_slot_grouping_builds_per_slot_histograms_with_fewer_updates():
    sizes = (3, 64, 1, 300, 4, 7, 5, 2)
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(size, size=2_000) for size in sizes], np.uint16)
    weights = rng.integers(-9, 9, 2_000)
    groups = growth.SlotGroups(sizes)
    codes = zip(groups.codes(bins).T, groups.widths)
    (actual,) = groups.by_entry(
        [np.bincount(code, weights, width)[None] for code, width in codes]
    )
    expected = [np.bincount(slot, weights, size) for slot, size in zip(bins, sizes)]
    assert_array_equal(actual, np.concatenate(expected))
    assert len(groups.widths) == 3


def random_block(sizes: tuple[int, ...], num_rows: int) -> growth.Block:
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(size, size=num_rows) for size in sizes], np.uint16)
    sampling_keys = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    return growth.Block(
        bins, sampling_keys, rng.integers(3, size=num_rows), rng.random(num_rows) - 0.5
    )


@pytest.mark.parametrize(("depth", "updates"), [(1, 1), (2, 1), (4, 2), (5, 3), (9, 7)])
@pytest.mark.parametrize("sizes", [(3, 64, 4), (300, 2), (2,)])
def test_sharing_updates_between_trees_preserves_histograms(
    monkeypatch, sizes, depth, updates
):
    bins = random_block(sizes, 900).bins
    groups = growth.SlotGroups(sizes)
    rng = np.random.default_rng(1)
    levels = []
    expected = []
    for width in (2**level for level in reversed(range(depth))):
        nodes = rng.integers(width, size=900)
        sample_mask = rng.random(900) < 0.6
        weights = rng.integers(-(2**20), 2**20, 900)
        levels.append(
            growth._LevelState(width, nodes, (growth._ONE_ROW + weights) * sample_mask)
        )
        node_masks = (nodes == np.arange(width)[:, None]) * sample_mask
        one_hot_bins = np.hstack(
            [np.eye(size)[slot] for slot, size in zip(bins, sizes)]
        )
        expected.append(
            [node_masks @ one_hot_bins, (node_masks * weights) @ one_hot_bins]
        )
    calls, original_sums = [], growth._sums_by_code
    monkeypatch.setattr(
        growth, "_sums_by_code", lambda *a: calls.append(a) or original_sums(*a)
    )
    actual = growth._build_histograms(groups, groups.codes(bins), levels)
    for histogram, expected_histogram in zip(actual, expected, strict=True):
        assert_array_equal(histogram, expected_histogram)
    assert len(calls) == updates
