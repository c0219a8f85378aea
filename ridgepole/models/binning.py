"""Bin training rows into cached blocks of compact bin indices and derive the candidate splits.

The cache is an RDD because it holds NumPy arrays that hundreds of jobs read without conversion.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from ridgepole.functions.sql import project, quote
from ridgepole.models.growth import BLOCK_ROWS, Block, Splits
from ridgepole.models.layout import FeatureLayout, arrow_to_matrix
from ridgepole.runtime import (
    WIDE_ROW_SETTINGS,
    tree_reduce,
    session_defaults,
    shared_folder,
    ship_package,
)


@dataclass(frozen=True)
class BinningSettings:
    """Each numeric feature gets up to ``max_bins`` bins, with ``significant_bits`` edge precision.

    Twelve bits distinguish calendar years while bounding the number of distinct values to count.
    Unlike a quantile sketch, exact counts give the same edges regardless of partitioning.
    """

    max_bins: int = 64
    significant_bits: int = 12

    def coarse(self, values: np.ndarray) -> np.ndarray:
        """Quantize values by rounding down to ``significant_bits`` of precision."""
        mantissas, exponents = np.frexp(values)
        bits = self.significant_bits
        return np.ldexp(np.floor(mantissas * 2**bits), exponents - bits)

    def edges(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the lower edges of approximately equal-frequency bins, excluding the first."""
        if len(values) <= self.max_bins:
            return values[1:]
        bin_indices = np.ceil(
            (self.max_bins - 1) * (counts.cumsum() - counts) / counts.sum()
        )
        return values[1:][np.diff(bin_indices) > 0]


@dataclass(frozen=True)
class BinnedRows:
    """An RDD of ``Block``, with the row count per fold and the target's midpoint and range."""

    blocks: RDD
    splits: Splits
    folds: dict[int, int]
    middle: float
    span: float


class _RawBlock(NamedTuple):
    slots: np.ndarray
    lots: np.ndarray
    folds: np.ndarray
    target: np.ndarray


class _SummaryStats(NamedTuple):
    """Row counts per fold, the target's min and max, and value counts per numeric feature."""

    folds: Counter
    low: float
    high: float
    values: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, numbers: int, binning: BinningSettings, rows: _RawBlock
    ) -> _SummaryStats:
        quantized = binning.coarse(rows.slots[:numbers])
        value_counts = [np.unique(slot, return_counts=True) for slot in quantized]
        return cls(
            Counter(rows.folds.tolist()),
            rows.target.min(),
            rows.target.max(),
            value_counts,
        )

    def merge(self, other: _SummaryStats) -> _SummaryStats:
        value_counts = []
        for left, right in zip(self.values, other.values):
            values, counts = map(np.concatenate, zip(left, right))
            unique_values, inverse_indices = np.unique(values, return_inverse=True)
            value_counts.append((unique_values, np.bincount(inverse_indices, counts)))
        low = min(self.low, other.low)
        high = max(self.high, other.high)
        return _SummaryStats(self.folds + other.folds, low, high, value_counts)


@contextmanager
def binned_rows(
    rows: DataFrame,
    layout: FeatureLayout,
    target: str,
    binning: BinningSettings = BinningSettings(),
) -> Iterator[BinnedRows]:
    """Bin rows without shuffling them. Requires ``key``, ``inputs``, ``fold`` and the target."""
    ship_package(rows.sparkSession)
    shared_folder(rows.sparkSession)
    projected_df = project(
        rows, "inputs", "fold", lot="xxhash64(key)", target=quote(target)
    )
    with session_defaults(rows.sparkSession, WIDE_ROW_SETTINGS):
        serialized_blocks = projected_df.mapInArrow(_pack_blocks, "rows binary").rdd
    raw_blocks = serialized_blocks.map(lambda row: pickle.loads(row[0]))
    cached_rdds = [raw_blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        block_stats = raw_blocks.map(
            partial(_SummaryStats.of, len(layout.numbers), binning)
        )
        stats = tree_reduce(block_stats, _SummaryStats.merge)
        if stats is None:
            raise ValueError("There are no training rows")
        edges = [binning.edges(values, counts) for values, counts in stats.values]
        splits = _candidate_splits(edges, layout)
        target_midpoint = (stats.low + stats.high) / 2
        blocks = raw_blocks.map(
            partial(_bin_block, edges, splits.first.dtype, target_midpoint)
        )
        cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        blocks.count()
        cached_rdds.pop(0).unpersist()
        fold_sizes = dict(sorted(stats.folds.items()))
        yield BinnedRows(
            blocks, splits, fold_sizes, target_midpoint, stats.high - stats.low or 1.0
        )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for start in range(0, len(input_batch), BLOCK_ROWS):
            batch = input_batch.slice(start, BLOCK_ROWS)
            raw_block = _RawBlock(
                np.nan_to_num(arrow_to_matrix(batch["inputs"])).T.copy(),
                batch["lot"].to_numpy().astype(np.uint64),
                batch["fold"].to_numpy().astype(np.int16),
                batch["target"].to_numpy(),
            )
            yield pa.record_batch({"rows": [pickle.dumps(raw_block)]})


def _bin_block(
    edges: list[np.ndarray], bin_type: np.dtype, middle: float, rows: _RawBlock
) -> Block:
    numeric_bins = [
        slot_edges.searchsorted(slot, "right")
        for slot_edges, slot in zip(edges, rows.slots)
    ]
    bins = np.array(
        [slot.astype(bin_type) for slot in [*numeric_bins, *rows.slots[len(edges) :]]]
    )
    return Block(bins, rows.lots, rows.folds, rows.target - middle)


def _candidate_splits(edges: list[np.ndarray], layout: FeatureLayout) -> Splits:
    splits_by_slot = [
        [
            (first_bin, len(slot_edges), feature, edge)
            for first_bin, edge in enumerate(slot_edges, 1)
        ]
        for feature, slot_edges in zip(layout.numbers, edges)
    ] + [
        [(level, level, feature, 0.5) for level, feature in enumerate(features, 1)]
        for features in layout.indicators
    ]
    no_split = (1, 0, -1, 0.0)
    entries = [
        (slot, *split)
        for slot, splits in enumerate(splits_by_slot)
        for split in [no_split, *splits]
    ]
    slot, first_bin, last_bin, feature, threshold = map(np.array, zip(*entries))
    bin_type = np.min_scalar_type(first_bin.max())
    return Splits(
        slot, first_bin.astype(bin_type), last_bin.astype(bin_type), feature, threshold
    )
