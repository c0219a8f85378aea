"""Fitted regression trees stored as flat arrays for vectorized inference on Arrow batches.

An ensemble has thousands of splits. As one SQL expression it would be too large for the JVM to
compile, and as a join against a node table it would multiply the rows by the number of trees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# A model is broadcast to every task; at about 50 bytes per node this caps its size at 250 MB.
MAX_NODES = 5_000_000

_LEVELS_PER_BYTE = 8
_POOLS_PER_SORT = 256
_SPLIT_CACHE_SIZE = 2_048


@dataclass(frozen=True)
class Trees:
    """A tree ensemble with one array entry per node; each tree's nodes are contiguous.

    Attributes:
        roots: the index of each tree's root, which is its first node.
        feature: the index of the feature that a node splits on, or -1 for a leaf.
        threshold: the split threshold; rows with a smaller value go left.
        nulls_left: whether rows with a missing value go left.
        left, right: the child node indices; a leaf points to itself.
        cover: the number of training rows that reached the node.
        value: a leaf's contribution to the prediction.
        samples: for a distribution model, each leaf's target values, padded with NaN.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    nulls_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    samples: np.ndarray | None = None

    def __post_init__(self) -> None:
        if len(self.feature) > MAX_NODES:
            raise ValueError(f"A model may have at most {MAX_NODES:,} tree nodes")

    @classmethod
    def from_nodes(
        cls,
        tree_no: np.ndarray,
        node_no: np.ndarray,
        left_no: np.ndarray,
        right_no: np.ndarray,
        **columns: np.ndarray,
    ) -> Trees:
        """Build an ensemble from per-tree node numbers: 0 is the root and -1 means no child."""
        order = np.lexsort((node_no, tree_no))
        tree_key = np.asarray(tree_no, np.int64)[order] << 32
        node_keys = tree_key + np.asarray(node_no)[order]

        def resolve_child_indices(child_no: np.ndarray) -> np.ndarray:
            child_keys = np.where(child_no < 0, node_keys, tree_key + child_no)
            if not np.isin(child_keys, node_keys).all():
                raise ValueError("A tree points to a node that does not exist")
            return np.searchsorted(node_keys, child_keys)

        return cls(
            roots=np.flatnonzero(node_keys == tree_key),
            left=resolve_child_indices(np.asarray(left_no)[order]),
            right=resolve_child_indices(np.asarray(right_no)[order]),
            **{name: np.asarray(column)[order] for name, column in columns.items()},
        )

    def children(self, node: int) -> tuple[int, int]:
        """Return the left and right child indices of a split node."""
        return int(self.left[node]), int(self.right[node])

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, yield the index of the leaf that each row reaches."""
        evaluate_split = make_split_evaluator(self, features)
        for root in self.roots:
            # Near the root it is cheapest to evaluate every split for all rows, one byte per row.
            # Deeper levels have too many splits for that, so each row traverses only its own path.
            positions = self._choose(
                evaluate_split, root, _LEVELS_PER_BYTE, frontier := []
            )
            nodes = np.array(frontier)[
                np.broadcast_to(positions, len(features)).astype(np.intp)
            ]
            rows = np.arange(
                len(features) if (self.feature[frontier] >= 0).any() else 0
            )
            while len(rows := rows[self.feature[nodes[rows]] >= 0]):
                current = nodes[rows]
                values = features[rows, self.feature[current]]
                left = np.where(
                    np.isnan(values),
                    self.nulls_left[current],
                    values < self.threshold[current],
                )
                nodes[rows] = np.where(left, self.left[current], self.right[current])
            yield nodes

    def _choose(
        self,
        evaluate_split: Callable[[int], np.ndarray],
        node: int,
        levels: int,
        frontier: list[int],
    ) -> np.ndarray:
        """Traverse up to ``levels`` levels and return each row's index into ``frontier``.

        Leaves and nodes at the depth limit are appended to ``frontier``.

        This is a method because a recursive closure would create a reference cycle, keeping every
        batch in memory until Python's next full garbage collection.
        """
        if self.feature[node] < 0 or not levels:
            frontier.append(node)
            return np.array([len(frontier) - 1], np.uint8)
        left, right = (
            self._choose(evaluate_split, c, levels - 1, frontier)
            for c in self.children(node)
        )
        return right + evaluate_split(node) * (left - right)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values across all trees."""
        return sum(self.value[nodes] for nodes in self.leaves(features))

    def quantiles(self, features: np.ndarray, levels: Sequence[float]) -> np.ndarray:
        """Return the quantiles of each row's pooled leaf samples, using the inverse empirical CDF."""
        leaf_indices = np.column_stack(list(self.leaves(features)))
        pool_sizes = np.count_nonzero(~np.isnan(self.samples), axis=1)[
            leaf_indices
        ].sum(axis=1)
        ranks = (
            np.maximum(np.ceil(np.outer(pool_sizes, levels).round(9)), 1).astype(
                np.intp
            )
            - 1
        )
        quantile_values = np.empty(ranks.shape)
        for start in range(0, len(features), _POOLS_PER_SORT):
            rows = slice(start, start + _POOLS_PER_SORT)
            pooled_samples = self.samples[leaf_indices[rows]].reshape(
                len(ranks[rows]), -1
            )
            pooled_samples.sort(axis=1)
            quantile_values[rows] = np.take_along_axis(
                pooled_samples, ranks[rows], axis=1
            )
        return quantile_values


def make_split_evaluator(
    trees: Trees, features: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Return a function that maps a split node to a uint8 mask, with 1 for rows that go left."""

    @lru_cache(_SPLIT_CACHE_SIZE)
    def evaluate(feature: int, threshold: float, nulls_left: bool) -> np.ndarray:
        values = features[:, feature]
        return (~(values >= threshold) if nulls_left else values < threshold).view(
            np.uint8
        )

    return lambda node: evaluate(
        trees.feature[node], trees.threshold[node], trees.nulls_left[node]
    )
