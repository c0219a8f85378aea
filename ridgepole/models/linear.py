"""Least squares, ridge and lasso regression from per-fold moments.

Means and co-moments are sufficient statistics for all three, and for the squared error on a
validation fold. One distributed pass therefore covers every fold and every penalty, whereas a
grid search with MLlib's ``LinearRegression`` would scan the data 300 times per model family.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgepole.models.layout import FeatureLayout
from ridgepole.operators.moments import Moments, grouped_moments

_RANK_TOLERANCE = 1e-12
_LASSO_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``base_value + weights . (features - means)``, imputing missing features as 0."""

    weights: np.ndarray
    means: np.ndarray
    base_value: float

    @property
    def used_features(self) -> np.ndarray:
        """The positions of the features with a nonzero weight."""
        return np.flatnonzero(self.weights)

    def attribute(self, features: np.ndarray, positions: Sequence[int]) -> np.ndarray:
        """Return each row's Shapley values for the features at the given positions."""
        return self._terms(features)[:, list(positions)]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row."""
        return self.base_value + self._terms(features).sum(axis=1)

    def _terms(self, features: np.ndarray) -> np.ndarray:
        return (np.where(np.isnan(features), 0.0, features) - self.means) * self.weights


@dataclass(frozen=True)
class RegressionStats:
    """Row count, mean and covariance of the features, with the target as the last variable."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, moments: Moments, variables: Sequence[int]) -> RegressionStats:
        """Build statistics for the given variables from moments of rows with no missing values."""
        row_count = int(moments.count[0, 0])
        covariance = moments.cross[np.ix_(variables, variables)] / row_count
        return cls(row_count, moments.mean.diagonal()[list(variables)], covariance)

    @property
    def deviations(self) -> np.ndarray:
        """Each feature's population standard deviation."""
        return np.sqrt(np.maximum(self.covariance.diagonal()[:-1], 0.0))

    def rmse(self, model: LinearModel) -> float:
        """Return the model's root mean squared error on the summarised rows."""
        coefficients = np.append(model.weights, -1.0)
        bias = model.predict(self.mean[None, :-1])[0] - self.mean[-1]
        return float(
            np.sqrt(max(coefficients @ self.covariance @ coefficients, 0.0) + bias**2)
        )

    def least_squares(self) -> LinearModel:
        """Fit ordinary least squares, returning the minimum-norm solution if rank-deficient."""
        positions, correlation, target_cov = self._standardized()
        eigvals, eigvecs = np.linalg.eigh(correlation)
        nonzero = eigvals > _RANK_TOLERANCE * eigvals.max(initial=0.0)
        weights = eigvecs[:, nonzero] @ (
            target_cov @ eigvecs[:, nonzero] / eigvals[nonzero]
        )
        # Rank is determined on standardised features, but the norm is minimised in original units.
        scale = self.deviations[positions]
        null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero] / scale[:, None])
        return self._model(
            positions, weights - null_basis @ (weights / scale @ null_basis) * scale
        )

    def ridge(self, alphas: Sequence[float]) -> list[LinearModel]:
        """Minimise the summed squared error plus alpha times the squared standardised weights."""
        positions, correlation, target_cov = self._standardized()
        eigvals, eigvecs = np.linalg.eigh(correlation)
        nonzero = eigvals > _RANK_TOLERANCE * eigvals.max(initial=0.0)
        eigvals, eigvecs = eigvals[nonzero], eigvecs[:, nonzero]
        return [
            self._model(
                positions,
                eigvecs @ (target_cov @ eigvecs / (eigvals + alpha / self.rows)),
            )
            for alpha in alphas
        ]

    def lasso(
        self, alphas: Sequence[float], max_steps: int = 50_000
    ) -> list[LinearModel]:
        """Minimise half the mean squared error plus alpha times the absolute standardised weights.

        All alphas are solved together by accelerated proximal gradient descent with adaptive
        restarts (O'Donoghue and Candes, 2015), which leaves unused weights at exactly 0. Among
        perfectly correlated features, only the first is used. Raises ``ArithmeticError`` if the
        solver does not converge within ``max_steps``.
        """
        positions, correlation, target_cov = self._standardized()
        distinct = ~np.tril(np.abs(correlation) > 1 - _RANK_TOLERANCE, -1).any(axis=1)
        positions, correlation, target_cov = (
            positions[distinct],
            correlation[np.ix_(distinct, distinct)],
            target_cov[distinct],
        )
        step_size = 1.0 / np.linalg.eigvalsh(correlation).max(initial=1.0)
        threshold = step_size * np.asarray(alphas)[:, None]
        tolerance = step_size * _LASSO_TOLERANCE * np.sqrt(self.covariance[-1, -1])
        weights = lookahead = np.zeros((len(threshold), len(target_cov)))
        momentum_steps = np.zeros_like(threshold)
        for _ in range(max_steps):
            updated = lookahead + step_size * (target_cov - lookahead @ correlation)
            previous, weights = weights, updated - np.clip(
                updated, -threshold, threshold
            )
            if np.abs(weights - lookahead).max(initial=0.0) <= tolerance:
                break
            is_descent = ((weights - lookahead) * (weights - previous)).sum(
                axis=1, keepdims=True
            ) > 0
            momentum_steps = (momentum_steps + 1) * is_descent
            lookahead = weights + momentum_steps / (momentum_steps + 3) * (
                weights - previous
            )
        else:
            raise ArithmeticError(f"The lasso did not converge in {max_steps:,} steps")
        return [
            self._model(positions, standardized_weights)
            for standardized_weights in weights
        ]

    def _standardized(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return non-constant features' positions, correlations and scaled target covariances."""
        positions = np.flatnonzero(self.deviations)
        scale = self.deviations[positions]
        correlation = self.covariance[np.ix_(positions, positions)] / np.outer(
            scale, scale
        )
        return positions, correlation, self.covariance[positions, -1] / scale

    def _model(
        self, positions: np.ndarray, standardized_weights: np.ndarray
    ) -> LinearModel:
        weights = np.zeros(len(self.mean) - 1)
        weights[positions] = standardized_weights / self.deviations[positions]
        return LinearModel(weights, self.mean[:-1], float(self.mean[-1]))


def fit_group_intercepts(groups: Sequence[RegressionStats]) -> np.ndarray:
    """Return each group's intercept from a fixed-effects least-squares fit with shared weights.

    The weights are estimated from within-group variation only (Frisch and Waugh, 1933). The
    minimum-norm solution is used, so a feature that is constant within every group has weight 0.
    """
    sizes = [group.rows for group in groups]
    means = np.array([group.mean for group in groups])
    within_cov = sum(group.rows * group.covariance for group in groups) / sum(sizes)
    weights = (
        RegressionStats(sum(sizes), np.zeros(len(within_cov)), within_cov)
        .least_squares()
        .weights
    )
    return means[:, -1] - means[:, :-1] @ weights


PenalizedFit = Callable[[RegressionStats, Sequence[float]], list[LinearModel]]


@dataclass(frozen=True)
class FoldMoments:
    """Per-fold joint moments of the features followed by the ``targets``."""

    folds: Mapping[int, Moments]
    targets: Sequence[str]

    @classmethod
    def measure(
        cls, rows: DataFrame, layout: FeatureLayout, targets: Sequence[str]
    ) -> FoldMoments:
        """Compute per-fold moments of rows with ``inputs``, ``fold`` and the target columns."""

        def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
            features = layout.expand(batch["inputs"])
            features[np.isnan(features)] = 0.0
            return np.column_stack(
                [features, *(batch[target].to_numpy() for target in targets)]
            )

        folds = grouped_moments(
            rows.select("inputs", "fold", *targets), to_matrix, "fold"
        )
        if not folds:
            raise ValueError("There are no training rows")
        return cls(folds, targets)

    def regression(
        self, target: str, folds: Sequence[int] | None = None
    ) -> RegressionStats:
        """Return regression statistics pooled over the given folds (all folds by default)."""
        selected_folds = self.folds if folds is None else folds
        pooled = reduce(Moments.merge, (self.folds[fold] for fold in selected_folds))
        feature_count = len(pooled.mean) - len(self.targets)
        return RegressionStats.of(
            pooled, [*range(feature_count), feature_count + self.targets.index(target)]
        )

    def rotations(
        self, target: str
    ) -> dict[int, tuple[RegressionStats, RegressionStats]]:
        """Return the (training, validation) statistics for each held-out fold."""
        if len(self.folds) < 2:
            raise ValueError(
                "Cross-validation needs training rows in at least two folds"
            )
        return {
            validation_fold: (
                self.regression(
                    target, [fold for fold in self.folds if fold != validation_fold]
                ),
                self.regression(target, [validation_fold]),
            )
            for validation_fold in self.folds
        }

    def cross_validate(
        self, target: str, fit: PenalizedFit, alphas: Sequence[float]
    ) -> list[float]:
        """Return each alpha's mean validation RMSE across folds."""
        errors = [
            [validation_stats.rmse(model) for model in fit(train_stats, alphas)]
            for train_stats, validation_stats in self.rotations(target).values()
        ]
        return np.mean(errors, axis=0).tolist()
