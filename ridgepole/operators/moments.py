"""Single-pass computation of counts, means and co-moments across many columns."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgepole.functions.sql import project
from ridgepole.runtime import tree_reduce, ship_package


@dataclass(frozen=True)
class Moments:
    """Square matrices whose entry (i, j) is computed over rows where both columns are non-null.

    Attributes:
        count: the number of such rows.
        mean: the mean of column i.
        square: the sum of column i's squared deviations from that mean.
        cross: the sum of the products of both columns' deviations.
    """

    count: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    cross: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a batch, treating NaN as missing."""
        not_null = ~np.isnan(matrix)
        # Shift each column by one of its own values to keep sums small and constants exactly 0.
        offset = np.nan_to_num(
            matrix[not_null.argmax(axis=0), np.arange(matrix.shape[1])]
        )
        shifted = np.subtract(matrix, offset, out=np.zeros_like(matrix), where=not_null)
        gram = shifted.T @ shifted
        if not_null.all():
            column_stats = (
                len(matrix),
                shifted.sum(axis=0)[:, None],
                gram.diagonal()[:, None],
            )
            count, total, sum_sq = (
                np.full(gram.shape, stat, float) for stat in column_stats
            )
        else:
            mask = not_null.astype(float)
            count, total, sum_sq = (
                term.T @ mask for term in (mask, shifted, shifted**2)
            )
        mean = total / np.maximum(count, 1)
        return cls(
            count, mean + offset[:, None], sum_sq - total * mean, gram - total * mean.T
        )

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        weight = other.count / np.maximum(count, 1)
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * weight,
            self.square + other.square + delta * delta * self.count * weight,
            self.cross + other.cross + delta * delta.T * self.count * weight,
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation, or None if either column is constant on shared rows."""
        if self.square[i, j] <= 0 or self.square[j, i] <= 0:
            return None
        return float(
            self.cross[i, j] / math.sqrt(self.square[i, j] * self.square[j, i])
        )

    def pair(self, i: int, j: int) -> tuple[int, float | None]:
        """Return the pairwise-complete row count and the correlation of two columns."""
        return int(self.count[i, j]), self.correlation(i, j)


def column_moments(df: DataFrame, exprs: Iterable[str]) -> Moments:
    """Compute the moments of numeric SQL expressions over all rows."""

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        ).T

    double_exprs = {f"value_{i}": f"double({expr})" for i, expr in enumerate(exprs)}
    by_group = (
        grouped_moments(project(df, **double_exprs), to_matrix) if double_exprs else {}
    )
    return by_group.get(
        0, Moments(*np.zeros((4, len(double_exprs), len(double_exprs))))
    )


def grouped_moments(
    df: DataFrame,
    to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    group_col: str | None = None,
) -> dict[int, Moments]:
    """Compute moments by a low-cardinality integer ``group_col``, or for all rows as group 0.

    In SQL this would take thousands of aggregates; here each Arrow batch is one matrix product.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in filter(len, batches):
            matrix = to_matrix(batch)
            groups = (
                batch[group_col].to_numpy() if group_col else np.zeros(len(batch), int)
            )
            batch_moments = {
                int(g): Moments.of(matrix[groups == g]) for g in np.unique(groups)
            }
            totals = _merge_groups(totals, batch_moments)
        yield pa.record_batch({"moments": [pickle.dumps(totals)]})

    ship_package(df.sparkSession)
    partials = df.mapInArrow(aggregate_partition, "moments binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )
    return dict(sorted((tree_reduce(partials, _merge_groups) or {}).items()))


def _merge_groups(
    left: dict[int, Moments], right: dict[int, Moments]
) -> dict[int, Moments]:
    return left | {
        g: left[g].merge(stats) if g in left else stats for g, stats in right.items()
    }
