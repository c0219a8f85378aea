"""One iteration of histogram-based tree growth: per-block statistics and split selection.

``measure`` runs on each block of rows, its results are summed across blocks, and
``advance_booster`` turns the totals into splits and leaf values. ``boosting`` runs these steps as
Spark jobs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np

from ridgepole.operators.splitting import SEED

BLOCK_ROWS = 2**15
# Gradients are quantised to fixed point, so their sums are order-independent and the model does
# not depend on partitioning. This also leaves the high bits of a double free to hold the row
# count, which halves the cost of building a histogram.
_GRADIENT_UNITS = 2**20
_ONE_ROW = 4.0 * BLOCK_ROWS * _GRADIENT_UNITS
# Residual bin edges as fractions of the target range, finest near 0 where leaf quantiles converge.
_RESIDUAL_EDGES = np.sinh(np.linspace(-8, 8, 257)) / np.sinh(8)
_NO_SPLIT = 0
# On levels with more nodes than this, look up each row's split instead of evaluating every split.
_NARROW_LEVEL = 16
_CODES_PER_GROUP = 256
# Two levels share a joint histogram as long as their node combinations fit in the CPU cache.
_NODES_PER_PAIR = 16


@dataclass(frozen=True)
class BoosterSettings:
    """Gradient boosting hyperparameters.

    ``row_share`` and ``feature_share`` are the per-tree subsampling fractions. A quantile model's
    leaves must be large enough to expect ``tail_rows`` rows beyond the quantile.
    """

    tree_count: int = 40
    learning_rate: float = 0.25
    max_depth: int = 4
    row_share: float = 1.0
    feature_share: float = 1.0
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    tail_rows: int = 5
    seed: int = SEED

    def leaf_value(self, total: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return a node's mean residual with L1 and L2 regularisation (Chen and Guestrin, 2016)."""
        soft_thresholded = total - np.clip(total, -self.l1_penalty, self.l1_penalty)
        return soft_thresholded / np.maximum(rows + self.l2_penalty, 1)


@dataclass(frozen=True)
class Splits:
    """Candidate splits: a row goes right if its bin in ``slot`` is within ``[first, last]``.

    There is one entry per bin of each input slot, so the entries also index the histograms.
    Bin 0 of a slot is not a split and has ``feature`` -1; entry 0 routes every row left.
    """

    slot: np.ndarray
    first: np.ndarray
    last: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray

    @cached_property
    def sizes(self) -> tuple[int, ...]:
        """The number of entries per slot."""
        return tuple(np.bincount(self.slot).tolist())

    @property
    def groups(self) -> SlotGroups:
        """The groups of slots that share a histogram, computed once per process."""
        return _build_slot_groups(self.sizes)

    @cached_property
    def range_ends(self) -> np.ndarray:
        """The entry index of the last bin that each split routes right."""
        return np.arange(len(self.slot)) + self.last - self.first.astype(int)

    @cached_property
    def features(self) -> np.ndarray:
        """The features with at least one candidate split."""
        return np.unique(self.feature[self.feature >= 0])

    def go_right(self, entries: int | np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return a mask of the bins routed right.

        Bins are unsigned, so those below ``first`` wrap around and fail the range check.
        """
        return bins - self.first[entries] <= self.last[entries] - self.first[entries]


class SlotGroups:
    """Low-cardinality slots, grouped so that one code encodes a row's bins for a whole group.

    Each row then needs one histogram update per group instead of one per slot. Per-bin totals
    are recovered by summing the per-code totals.
    """

    def __init__(self, sizes: tuple[int, ...]):
        self._groups: list[dict[int, int]] = []
        for slot, size in sorted(enumerate(sizes), key=lambda item: -item[1]):
            eligible = (
                g
                for g in self._groups
                if math.prod(g.values()) * size <= _CODES_PER_GROUP
            )
            if (group := next(eligible, None)) is None:
                self._groups.append(group := {})
            group[slot] = size
        self.widths = [math.prod(group.values()) for group in self._groups]
        slots = [
            slot for g in self._groups for slot, size in g.items() for _ in range(size)
        ]
        self._entries = np.argsort(slots, kind="stable")
        self._members = [
            self._bins_by_code(g) if len(g) > 1 else None for g in self._groups
        ]

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Encode bins of shape (slots, rows) as codes of shape (rows, groups)."""
        codes = np.zeros(
            (len(self._groups), bins.shape[1]), np.min_scalar_type(max(self.widths))
        )
        for code, group in zip(codes, self._groups):
            for slot, size in group.items():
                code *= size
                code += bins[slot]
        return codes.T

    def by_entry(self, by_code: list[np.ndarray]) -> np.ndarray:
        """Convert each group's totals by node and code to totals by node and ``Splits`` entry."""
        parts = [
            sums if m is None else sums @ m for sums, m in zip(by_code, self._members)
        ]
        return np.hstack(parts).take(self._entries, axis=1)

    @staticmethod
    def _bins_by_code(group: dict[int, int]) -> np.ndarray:
        codes = np.arange(math.prod(group.values()))
        indicators = []
        for size in reversed(group.values()):
            codes, bins = np.divmod(codes, size)
            indicators.insert(0, np.eye(size)[bins])
        return np.hstack(indicators)


@dataclass(frozen=True)
class Block:
    """At most ``BLOCK_ROWS`` rows: bins (slots by rows), key hashes, folds and centred target."""

    bins: np.ndarray
    lots: np.ndarray
    folds: np.ndarray
    target: np.ndarray


@dataclass(frozen=True)
class Tree:
    """A tree stored as one array of selected ``Splits`` entries per level.

    ``values`` are provisional while the tree grows, and final once ``covers`` is set.
    """

    number: int
    levels: tuple[np.ndarray, ...] = ()
    values: np.ndarray = field(default_factory=lambda: np.zeros(1))
    covers: np.ndarray | None = None

    def leaves(self, splits: Splits, bins: np.ndarray) -> np.ndarray:
        """Return each row's node index on the deepest level."""
        nodes = np.zeros(bins.shape[1], np.min_scalar_type(len(self.values) - 1))
        for level_entries in self.levels:
            if len(level_entries) > _NARROW_LEVEL:
                entries = level_entries.take(nodes)
                row_bins = bins.take(
                    splits.slot[entries] * len(nodes) + np.arange(len(nodes))
                )
                goes_right = splits.go_right(entries, row_bins) & (entries != _NO_SPLIT)
            else:
                goes_right = np.zeros(len(nodes), bool)
                for node, entry in enumerate(level_entries.tolist()):
                    if entry != _NO_SPLIT:
                        goes_right |= (nodes == node) & splits.go_right(
                            entry, bins[splits.slot[entry]]
                        )
            nodes += nodes + goes_right.view(np.uint8)
        return nodes


@dataclass(frozen=True)
class Booster:
    """Training state of a model that minimises squared error or a ``quantile``'s pinball loss.

    Attributes:
        held_fold: the validation fold to exclude from training, if any.
        growing: unfinished trees, oldest first, each one level shallower than the one before.
        pending: finished trees not yet applied to the blocks' stored residuals.
    """

    settings: BoosterSettings
    quantile: float | None = None
    held_fold: int | None = None
    growing: tuple[Tree, ...] = (Tree(0),)
    pending: tuple[Tree, ...] = ()

    def is_grown(self, tree: Tree) -> bool:
        """Return whether a tree is ready for its final leaf values. Tree 0 is the intercept."""
        return tree.number == 0 or len(tree.levels) == self.settings.max_depth

    def residuals(
        self, splits: Splits, bins: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray:
        """Return the stored residuals minus the predictions of the pending trees."""
        for tree in self.pending:
            residuals = residuals - tree.values.take(tree.leaves(splits, bins))
        return residuals

    def sample(self, tree: Tree, block: Block) -> np.ndarray:
        """Return a mask of a tree's training rows in a block, used for all levels and leaves."""
        fraction = self.settings.row_share if tree.number else 1
        mask = block.folds != (-1 if self.held_fold is None else self.held_fold)
        if fraction < 1:
            # An odd multiplier permutes the key hashes, which gives each tree a different sample.
            multiplier = _draw_tree_randoms(self.settings.seed, tree.number, 1) | 1
            mask &= block.lots * multiplier < np.uint64(fraction * 2.0**64)
        return mask


class _LevelState(NamedTuple):
    """A tree's deepest level: its width, and each row's node and packed count and gradient."""

    width: int
    nodes: np.ndarray
    weights: np.ndarray


def measure(
    booster: Booster,
    splits: Splits,
    target_range: float,
    block: Block,
    codes: np.ndarray,
    residuals: np.ndarray,
) -> list[np.ndarray]:
    """Compute one array of integer counts and sums per growing tree for a block.

    ``codes`` are the block's bins as encoded by ``splits.groups``.
    """
    scaled_residuals = booster.residuals(splits, block.bins, residuals) / target_range
    gradients = (
        scaled_residuals
        if booster.quantile is None
        else booster.quantile - (scaled_residuals < 0)
    )
    totals, levels = [], []
    for tree in booster.growing:
        nodes = tree.leaves(splits, block.bins)
        node_count = len(tree.values)
        mask = booster.sample(tree, block)
        if booster.is_grown(tree):
            rows = np.flatnonzero(mask)
            totals.append(
                _leaf_totals(
                    booster, nodes.take(rows), node_count, scaled_residuals.take(rows)
                )
            )
        else:
            levels.append(
                _LevelState(
                    node_count,
                    nodes,
                    (_ONE_ROW + _quantize_gradients(gradients)) * mask,
                )
            )
            # Subtract this tree's provisional output so the next tree does not fit the same error.
            if tree.levels:
                gradients = gradients - (tree.values / target_range).take(nodes)
    return totals + _build_histograms(splits.groups, codes, levels)


def advance_booster(
    booster: Booster, splits: Splits, target_range: float, totals: list[np.ndarray]
) -> Booster:
    """Finalise any fully grown tree, add a level to the others and start the next if needed."""
    growing, pending = [], list(booster.pending)
    for tree, total in zip(booster.growing, totals):
        if booster.is_grown(tree):
            pending.append(_finalize_tree(booster, tree, target_range, total))
        else:
            growing.append(_grow_level(booster, tree, splits, target_range, total))
    if (last_tree_no := booster.growing[-1].number) < booster.settings.tree_count:
        growing.append(Tree(last_tree_no + 1))
    return replace(booster, growing=tuple(growing), pending=tuple(pending))


@lru_cache(maxsize=64)
def _draw_tree_randoms(seed: int, tree_no: int, count: int) -> np.ndarray:
    """Generate seeded random integers for a tree, identical in every task."""
    rng = np.random.default_rng([seed, tree_no, count])
    return rng.integers(2**64, size=count, dtype=np.uint64)


@lru_cache(maxsize=4)
def _build_slot_groups(sizes: tuple[int, ...]) -> SlotGroups:
    return SlotGroups(sizes)


def _quantize_gradients(gradients: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(gradients, -1, 1) * _GRADIENT_UNITS)


def _sums_by_code(
    groups: SlotGroups, codes: np.ndarray, pair: list[_LevelState]
) -> list[np.ndarray]:
    """Sum the weights of one or two levels, each by group, node and code.

    A row's weights in two trees are packed into one complex number, so one update covers both.
    """
    first = pair[0]
    last = pair[-1]
    width = max(groups.widths)
    shape = (*(level.width for level in pair), width)
    offsets = first.nodes.astype(np.min_scalar_type(math.prod(shape)))
    weights = first.weights
    if len(pair) == 2:
        offsets = offsets * last.width + last.nodes
        weights = np.column_stack([weights, last.weights]).view(complex).ravel()
    offsets *= width
    sums = np.zeros((len(groups.widths), *shape), weights.dtype)
    for histogram, group_codes in zip(sums, codes.T):
        np.add.at(histogram.ravel(), (offsets + group_codes).astype(np.intp), weights)
    return [sums.real.sum(axis=2), sums.imag.sum(axis=1)] if len(pair) == 2 else [sums]


def _pair_by_width(widths: list[int]) -> Iterator[list[int]]:
    """Yield indices into descending ``widths``, pairing the widest remaining with the narrowest.

    The widest is yielded alone if the product of the two would exceed ``_NODES_PER_PAIR``.
    """
    indices = list(range(len(widths)))
    while indices:
        first = indices.pop(0)
        can_pair = indices and widths[first] * widths[indices[-1]] <= _NODES_PER_PAIR
        yield [first, indices.pop()] if can_pair else [first]


def _build_histograms(
    groups: SlotGroups, codes: np.ndarray, levels: list[_LevelState]
) -> list[np.ndarray]:
    """Compute each level's row counts and gradient sums by node and entry."""
    if not levels:
        return []
    widths = [level.width for level in levels]
    sums = {}
    for indices in _pair_by_width(widths):
        sums.update(
            zip(indices, _sums_by_code(groups, codes, [levels[i] for i in indices]))
        )
    by_code = np.concatenate([sums[index] for index in sorted(sums)], axis=1)
    packed = groups.by_entry(
        [histogram[:, :width] for histogram, width in zip(by_code, groups.widths)]
    )
    counts = np.rint(packed / _ONE_ROW)
    totals = np.array([counts, packed - counts * _ONE_ROW], np.int64)
    return np.split(totals, np.cumsum(widths)[:-1], axis=1)


def _leaf_totals(
    booster: Booster, leaves: np.ndarray, count: int, scaled_residuals: np.ndarray
) -> np.ndarray:
    """Compute per-leaf row counts and residual sums, or residual histograms for a quantile."""
    leaves = leaves.astype(np.intp)
    if booster.quantile is None:
        sums = np.bincount(leaves, _quantize_gradients(scaled_residuals), count)
        return np.array([np.bincount(leaves, minlength=count), sums], np.int64)
    bin_count = len(_RESIDUAL_EDGES) - 1
    flat_indices = leaves * bin_count + np.searchsorted(
        _RESIDUAL_EDGES[1:-1], scaled_residuals
    )
    return np.bincount(flat_indices, minlength=count * bin_count).reshape(
        count, bin_count
    )


def _finalize_tree(
    booster: Booster, tree: Tree, target_range: float, totals: np.ndarray
) -> Tree:
    """Set each leaf to the step that minimises the loss on its rows (Friedman, 2001)."""
    if booster.quantile is None:
        covers = totals[0]
        steps = target_range * totals[1] / _GRADIENT_UNITS / np.maximum(covers, 1)
    else:
        cumulative = np.pad(totals.cumsum(axis=1), ((0, 0), (1, 0)))
        covers = cumulative[:, -1]
        steps = target_range * np.array(
            [
                np.interp(booster.quantile * counts[-1], counts, _RESIDUAL_EDGES)
                for counts in cumulative
            ]
        )
    if tree.number:
        steps = booster.settings.learning_rate * booster.settings.leaf_value(
            steps * covers, covers
        )
    return replace(tree, values=steps, covers=covers)


def _grow_level(
    booster: Booster,
    tree: Tree,
    splits: Splits,
    target_range: float,
    totals: np.ndarray,
) -> Tree:
    """Select the split with the highest regularised gain for each node on the deepest level."""
    settings = booster.settings
    # The right child covers a range of entries, and the left child gets the rest of the node.
    cumulative = totals.cumsum(axis=2)
    right = (cumulative.take(splits.range_ends, axis=2) - cumulative + totals) * (
        splits.feature >= 0
    )
    left = cumulative[:, :, splits.sizes[0] - 1, None] - right
    # From here on, arrays are indexed by side, node and entry.
    row_counts = np.array([left[0], right[0]])
    values = settings.leaf_value(
        np.array([left[1], right[1]]) * (target_range / _GRADIENT_UNITS), row_counts
    )
    gains = (values**2 * (row_counts + settings.l2_penalty)).sum(axis=0)

    features = splits.features
    shuffled = features[
        _draw_tree_randoms(settings.seed, tree.number, len(features)).argsort()
    ]
    is_sampled = np.zeros(features.max(initial=0) + 2, bool)
    is_sampled[shuffled[: max(1, round(settings.feature_share * len(features)))]] = True
    quantile = booster.quantile
    min_leaf_rows = (
        1
        if quantile is None
        else max(settings.tail_rows / min(quantile, 1 - quantile), 1)
    )
    is_valid = is_sampled[splits.feature] & (row_counts.min(axis=0) >= min_leaf_rows)
    is_valid[:, _NO_SPLIT] = True
    best_splits = np.where(is_valid, gains, -np.inf).argmax(axis=1)
    child_values = values[:, np.arange(len(best_splits)), best_splits].T.ravel()
    return replace(
        tree,
        levels=(*tree.levels, best_splits),
        values=settings.learning_rate * child_values,
    )
