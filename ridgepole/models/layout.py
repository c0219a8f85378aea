"""Compact encoding of model inputs for Spark shuffles and Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from ridgepole.functions.sql import literal


def arrow_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length double arrays to a matrix; nulls become NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


@dataclass(frozen=True)
class FeatureLayout:
    """Maps an ``inputs`` array to a model's ``width`` features.

    The array holds the numeric features, then one level index per categorical column: the 1-based
    index of the active one-hot indicator, or 0 if none is set. A categorical column therefore
    takes one value in shuffles and Arrow batches, regardless of its cardinality.

    Attributes:
        numbers: the feature position of each numeric slot.
        indicators: for each categorical slot, the feature position of each of its levels.
    """

    width: int
    numbers: tuple[int, ...]
    indicators: tuple[tuple[int, ...], ...] = ()

    def expand(self, inputs: pa.Array) -> np.ndarray:
        """Expand a batch to a matrix of shape (rows, features). Features without a slot are 0."""
        slots = arrow_to_matrix(inputs)
        features = np.zeros((len(slots), self.width), order="F")
        features[:, list(self.numbers)] = slots[:, : len(self.numbers)]
        for levels, positions in zip(slots.T[len(self.numbers) :], self.indicators):
            rows = np.flatnonzero(levels)
            features[rows, np.take(positions, levels[rows].astype(np.intp) - 1)] = 1.0
        return features

    @property
    def slot_order(self) -> list[int]:
        """The feature position of each numeric slot, then of each entry of ``indicators_sql``."""
        return [*self.numbers, *chain.from_iterable(self.indicators)]

    def feature_sql(self, position: str) -> str:
        """Build SQL to read a feature from ``inputs`` by 0-based position; null if none is given."""
        slots = [-1] * self.width
        levels = [0] * self.width
        for slot, feature_index in enumerate(self.numbers):
            slots[feature_index] = slot
        for slot, feature_indices in enumerate(self.indicators, len(self.numbers)):
            for level, feature_index in enumerate(feature_indices, 1):
                slots[feature_index], levels[feature_index] = slot, level
        slot, level = (
            f"get({literal(lookup)}, {position})" for lookup in (slots, levels)
        )
        return (
            f"CASE WHEN {slot} < 0 THEN 0D WHEN {level} = 0 THEN get(inputs, {slot}) "
            f"ELSE double(get(inputs, {slot}) = {level}) END"
        )

    def indicators_sql(self, levels: str, first_slot: int, element_type: str) -> str:
        """Build SQL to one-hot encode ``levels``, starting at ``first_slot``, as one 0/1 array.

        Each column's indicators are sliced from a constant array with a single 1 in the middle.
        """
        parts = [f"cast(array() AS array<{element_type}>)"]
        for slot, size in enumerate(map(len, self.indicators), first_slot):
            template = f"cast({literal([0] * size + [1] + [0] * size)} AS array<{element_type}>)"
            parts.append(
                f"slice({template}, {size + 2} - int({levels}[{slot}]), {size})"
            )
        return f"concat({', '.join(parts)})"
