"""The encoder, fitted models and output settings needed to predict prices from raw house data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

import numpy as np

from ridgepole.models.linear import LinearModel
from ridgepole.models.shapley import TreeExplainer
from ridgepole.models.trees import Trees
from ridgepole.operators.encoding import Encoder

# The quantiles that bound a 90% prediction interval.
INTERVAL_LEVELS = (0.05, 0.95)

# Required submodels for each interval kind; the first one produces the point prediction.
SUBMODELS = {
    "none": ("point",),
    "quantile_models": ("point", "lower", "upper"),
    "distribution": ("distribution",),
}


@dataclass(frozen=True)
class Bundle:
    """A saved model.

    Attributes:
        target_transform: "log1p" if the submodels predict ln(1 + price), otherwise "none".
        interval_kind: a key of ``SUBMODELS``.
        metadata: training metadata, such as settings, seed and test metrics.
    """

    name: str
    target_transform: str
    interval_kind: str
    encoder: Encoder
    submodels: Mapping[str, Trees | LinearModel]
    metadata: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.interval_kind not in SUBMODELS:
            raise ValueError(
                f"Bundle {self.name!r} has unknown intervals {self.interval_kind!r}"
            )
        missing = [
            name for name in SUBMODELS[self.interval_kind] if name not in self.submodels
        ]
        if missing:
            raise ValueError(
                f"Bundle {self.name!r} is incomplete: it lacks {', '.join(missing)}"
            )

    @property
    def has_intervals(self) -> bool:
        """Whether the bundle produces prediction intervals as well as point predictions."""
        return self.interval_kind != "none"

    @cached_property
    def mean_model(self) -> Trees | LinearModel:
        """The point model; for a distribution, it averages the leaf sample means across trees."""
        if self.interval_kind != "distribution":
            return self.submodels["point"]
        trees = self.submodels["distribution"]
        sample_counts = np.maximum(
            np.count_nonzero(~np.isnan(trees.samples), axis=1), 1
        )
        means = np.nansum(trees.samples, axis=1) / sample_counts
        return replace(trees, value=means / len(trees.roots), samples=None)

    @cached_property
    def explainer(self) -> TreeExplainer | LinearModel:
        """The explainer that decomposes ``mean_model`` predictions into Shapley values."""
        model = self.mean_model
        return TreeExplainer(model) if isinstance(model, Trees) else model

    def mean_only(self) -> Bundle:
        """Return a bundle with only ``mean_model``, whose predictions the explanations sum to."""
        return replace(self, interval_kind="none", submodels={"point": self.mean_model})
