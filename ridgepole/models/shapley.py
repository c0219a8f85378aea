"""Exact Shapley values and interactions for a tree ensemble, computed per batch of rows.

Uses the path-dependent TreeSHAP value function (Lundberg, Erion and Lee, 2018): a split on a
feature outside the coalition weights both branches by their cover. A leaf's weight is then a
product of one factor per feature on its path: an indicator (1 if the row satisfies that feature's
split conditions, else 0) when the feature is in the coalition, and the cover fraction otherwise.
The Shapley value of such a product is the integral of a polynomial (Owen, 1972), which
Gauss-Legendre quadrature evaluates exactly. The same holds for pairwise interactions (Grabisch
and Roubens, 1999).

A subtree's contribution depends only on a row's split outcomes, so it is computed once per
bitmask of outcomes and then looked up for each row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain, combinations, islice

import numpy as np

from ridgepole.models.trees import Trees, make_split_evaluator

# A subtree is processed as a unit if the bitmask of its own and ancestor splits fits in one byte.
_PATTERN_BITS = 8
# Limit on precomputed subtree lookup tables. Each takes at most 16 KB, or 56 KB for pairs.
_TABULATED_PARTS = 4_096

# The path from the root to a node, as (split node, child taken) pairs.
_Path = tuple[tuple[int, int], ...]
# Feature indices in ascending order.
_Coalition = tuple[int, ...]


class _CoalitionDividends:
    """Computes the Shapley interaction index for coalitions of ``size`` features sharing a path."""

    def __init__(self, trees: Trees, size: int):
        self._trees, self._size = trees, size
        self._tables = {
            paths[0]: self._by_pattern(splits, paths, np.arange(2 ** len(splits)))
            for splits, paths in islice(self._parts(), _TABULATED_PARTS // size**2)
            if len(splits) <= _PATTERN_BITS
        }

    def _gains(
        self, features: np.ndarray, coalitions: Sequence[_Coalition]
    ) -> np.ndarray:
        goes_left = make_split_evaluator(self._trees, features)
        totals = np.zeros((len(coalitions), len(features)))
        by_coalition = dict(zip(coalitions, totals))
        members = set(chain.from_iterable(coalitions))
        for splits, paths in self._parts():
            if members.isdisjoint(self._trees.feature[splits].tolist()):
                continue
            lookup = self._tables.get(paths[0])
            pattern = np.zeros(len(features), np.uint64 if lookup is None else np.uint8)
            for node in reversed(splits):
                pattern += pattern + goes_left(node)
            if lookup is None:
                unique_patterns, pattern = np.unique(pattern, return_inverse=True)
                lookup = self._by_pattern(splits, paths, unique_patterns)
            pattern = pattern.astype(np.intp)
            for coalition in by_coalition.keys() & lookup:
                by_coalition[coalition] += lookup[coalition][pattern]
        return totals.T

    def _parts(self) -> Iterator[tuple[list[int], list[_Path]]]:
        """Yield the splits and leaf paths of subtrees that partition the ensemble's leaves."""
        trees = self._trees
        stack = [
            (root, ()) for root in trees.roots.tolist() if trees.feature[root] >= 0
        ]
        while stack:
            node, path = stack.pop()
            free_bits = max(_PATTERN_BITS - len(path), 0)
            paths = list(islice(self._leaf_paths(node, path), free_bits + 2))
            if len(paths) <= free_bits + 1:
                yield sorted(
                    {split for leaf_path in paths for split, _ in leaf_path}
                ), paths
            else:
                stack += [
                    (child, (*path, (node, child))) for child in trees.children(node)
                ]

    def _leaf_paths(self, node: int, path: _Path) -> Iterator[_Path]:
        if self._trees.feature[node] < 0:
            yield path
            return
        for child in self._trees.children(node):
            yield from self._leaf_paths(child, (*path, (node, child)))

    def _by_pattern(
        self, splits: list[int], paths: list[_Path], patterns: np.ndarray
    ) -> dict[_Coalition, np.ndarray]:
        """Return each coalition's contribution per pattern; bit k is set if split k went left."""
        trees, lookup = self._trees, {}
        went_left = {
            node: (patterns >> bit) & 1 == 1 for bit, node in enumerate(splits)
        }
        for path in paths:
            terms = {}
            for node, child in path:
                on_path, fraction = terms.get(
                    feature := int(trees.feature[node]), (True, 1.0)
                )
                terms[feature] = (
                    on_path & (went_left[node] == (child == trees.left[node])),
                    fraction * trees.cover[child] / trees.cover[node],
                )
            if len(terms) < self._size:
                continue
            feature_ids = sorted(terms)
            on_path, fractions = (
                np.array(col, float) for col in zip(*map(terms.get, feature_ids))
            )
            coalitions = np.array([*combinations(range(len(terms)), self._size)])
            integral = 0.0
            for point, weight in _quadrature(len(terms) - self._size):
                factors = fractions[:, None] * (1 - point) + on_path * point
                integral += (
                    weight * factors.prod(axis=0) / factors[coalitions].prod(axis=1)
                )
            marginal = (on_path - fractions[:, None])[coalitions].prod(axis=1)
            contribs = trees.value[path[-1][1]] * marginal * integral
            for coalition, contrib in zip(
                combinations(feature_ids, self._size), contribs
            ):
                lookup[coalition] = lookup.get(coalition, 0.0) + contrib
        return lookup


class TreeExplainer(_CoalitionDividends):
    """Decomposes a prediction into ``base_value`` plus one contribution per used feature."""

    def __init__(self, trees: Trees):
        super().__init__(trees, size=1)
        is_leaf = trees.feature < 0
        root_cover = np.repeat(
            trees.cover[trees.roots], np.diff([*trees.roots, len(is_leaf)])
        )
        self.base_value = float((trees.value * trees.cover / root_cover)[is_leaf].sum())
        self.used_features = np.unique(trees.feature[~is_leaf])

    def attribute(
        self, features: np.ndarray, feature_indices: Sequence[int]
    ) -> np.ndarray:
        """Return each row's Shapley values for the features at the given indices."""
        return self._gains(features, list(zip(feature_indices)))


class PairExplainer(_CoalitionDividends):
    """Computes interactions for the feature ``pairs`` that share a path; all others are zero.

    The interaction is one feature's Shapley value when the other is always in the coalition,
    minus its value when the other never is. It is symmetric and is not halved.
    """

    def __init__(self, trees: Trees):
        super().__init__(trees, size=2)
        paths = (path for _, subtree_paths in self._parts() for path in subtree_paths)
        path_features = (
            sorted({int(trees.feature[node]) for node, _ in path}) for path in paths
        )
        self.pairs = sorted(
            {pair for ids in path_features for pair in combinations(ids, 2)}
        )

    def interactions(self, features: np.ndarray) -> np.ndarray:
        """Return each row's interaction value for every pair in ``pairs``."""
        return self._gains(features, self.pairs)


@cache
def _quadrature(degree: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1], exact up to the polynomial degree."""
    points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    return list(zip((points + 1) / 2, weights / 2))
