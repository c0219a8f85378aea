"""Quantile prediction from a pretrained model and labelled context rows, without retraining.

The model stays frozen. Its features and per-tree outputs form a row embedding, on which a Bayesian
linear residual correction with a zero-mean prior is fitted from the context. The fit only needs
sufficient statistics, so it scales to any context size without sampling. Quantiles are calibrated
by scaling the model's interval width to match the residuals on a held-out part of the context
(split conformal prediction; Lei et al., 2018).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgepole.functions.sql import project
from ridgepole.models.bundle import Bundle
from ridgepole.models.linear import LinearModel, RegressionStats
from ridgepole.models.trees import Trees
from ridgepole.operators.moments import grouped_moments
from ridgepole.operators.ranking import exact_quantiles
from ridgepole.operators.scoring import prediction_column

# Strength of the correction's zero-mean prior, as an equivalent number of context rows.
PRIOR_ROWS = 500
# Minimum interval width in log space, for rows whose lower and upper bounds nearly coincide.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class ConditionedModel:
    """Frozen point and bound models, with a correction and scale factors fitted on a context."""

    point: Trees
    lower: Trees
    upper: Trees
    correction: LinearModel | None = None
    stretches: Sequence[float] = ()

    def describe(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's embedding and the frozen model's prediction."""
        tree_outputs = [
            self.point.value[leaves] for leaves in self.point.leaves(features)
        ]
        return np.column_stack([np.nan_to_num(features), *tree_outputs]), sum(
            tree_outputs
        )

    def centre_and_spread(self, features: np.ndarray) -> np.ndarray:
        """Return two columns: the corrected prediction and the frozen model's interval width."""
        embedding, prediction = self.describe(features)
        width = np.abs(self.upper.predict(features) - self.lower.predict(features))
        centre = prediction + self.correction.predict(embedding)
        return np.column_stack([centre, np.maximum(width, _MIN_SPREAD)])

    def quantiles(self, features: np.ndarray) -> np.ndarray:
        """Predict quantiles in log space, with one column per calibrated level."""
        centre, spread = self.centre_and_spread(features).T
        return centre[:, None] + np.outer(spread, self.stretches)


def condition_on_context(
    bundle: Bundle,
    correction_df: DataFrame,
    calibration_df: DataFrame,
    levels: Sequence[float],
) -> ConditionedModel:
    """Correct and calibrate a bundle on two context splits with ``inputs`` and a ``log`` price."""
    if (bundle.target_transform, bundle.interval_kind) != ("log1p", "quantile_models"):
        raise ValueError(
            "Only a log-price bundle with quantile models can be given a context"
        )
    model = ConditionedModel(**bundle.submodels)
    layout = bundle.encoder.layout

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        embedding, prediction = model.describe(layout.expand(batch["inputs"]))
        return np.column_stack([embedding, batch["log"].to_numpy() - prediction])

    moments = grouped_moments(correction_df.select("inputs", "log"), to_matrix).get(0)
    if moments is None:
        raise ValueError("The context has no rows to correct the model with")
    (correction,) = RegressionStats.of(moments, range(len(moments.mean))).ridge(
        [PRIOR_ROWS]
    )
    corrected_model = replace(model, correction=correction)

    fit_col = prediction_column(
        calibration_df.sparkSession, layout, corrected_model.centre_and_spread
    )
    errors_df = project(
        calibration_df.withColumn("fit", fit_col), error="(log - fit[0]) / fit[1]"
    )
    levels_by_name = {f"level_{i}": level for i, level in enumerate(levels)}
    row_count, *scale_factors = exact_quantiles(
        errors_df, [], "error", levels_by_name
    ).first()
    if not row_count:
        raise ValueError("The context has no rows to calibrate the quantiles with")
    return replace(corrected_model, stretches=scale_factors)
