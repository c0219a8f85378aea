"""Training and test examples from labelled sales, with one split shared by all model families."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ridgepole.functions.sql import project
from ridgepole.functions.statistics import TARGET_SCALES, to_price, to_target
from ridgepole.housing.columns import KEY, LABEL, ColumnCatalog
from ridgepole.housing.rules import CLEANING_RULES, build_feature_rules
from ridgepole.models.binning import BinnedRows, BinningSettings, binned_rows
from ridgepole.models.forest import VectorRows, vector_rows
from ridgepole.models.layout import FeatureLayout
from ridgepole.models.linear import FoldMoments
from ridgepole.operators.cleaning import Imputer
from ridgepole.operators.encoding import Encoder
from ridgepole.operators.scoring import prediction_column, predict_each
from ridgepole.operators.splitting import (
    DEFAULT_PROTOCOL,
    EvaluationProtocol,
    assign_splits,
)
from ridgepole.runtime import run_concurrently, spread


def fit_encoder(sales: DataFrame, catalog: ColumnCatalog) -> Encoder:
    """Fit the same encoder as the cleaning and feature stages, using only its source columns."""
    rules = build_feature_rules(catalog.grades)
    encoder, medians = run_concurrently(
        sales.sparkSession,
        [
            lambda: Encoder.fit(sales, rules),
            lambda: Imputer.fit(project(sales, *rules.sources), CLEANING_RULES).medians,
        ],
    )
    return replace(encoder, fills=medians)


def split_sales(
    sales: DataFrame, protocol: EvaluationProtocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Filter to sales with a positive price and assign each a ``split_name`` and ``fold``."""
    return assign_splits(sales.filter(f"{LABEL} > 0"), KEY, protocol)


@dataclass(frozen=True)
class Examples:
    """Rows with ``key``, ``inputs``, ``split_name``, ``fold``, and targets ``raw`` and ``log``."""

    rows: DataFrame
    encoder: Encoder

    @classmethod
    def of(
        cls,
        encoded_df: DataFrame,
        encoder: Encoder,
        protocol: EvaluationProtocol = DEFAULT_PROTOCOL,
    ) -> Examples:
        """Build examples from encoded sales that already have an ``inputs`` column."""
        targets = {
            scale: to_target(LABEL, transform)
            for scale, transform in TARGET_SCALES.items()
        }
        return cls(
            project(split_sales(encoded_df, protocol), "*", key=KEY, **targets), encoder
        )

    @classmethod
    def from_sales(
        cls, sales: DataFrame, catalog: ColumnCatalog, *passthrough_columns: str
    ) -> Examples:
        """Build examples from raw sales without materializing intermediate stages."""
        encoder = fit_encoder(sales, catalog)
        return cls.of(
            encoder.encode(spread(sales, KEY), KEY, LABEL, *passthrough_columns),
            encoder,
        )

    @property
    def layout(self) -> FeatureLayout:
        """The feature layout of the ``inputs`` column."""
        return self.encoder.layout

    @property
    def training(self) -> DataFrame:
        """The training split."""
        return self.rows.filter("split_name = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test split."""
        return self.rows.filter("split_name = 'test'")

    def moments(self) -> FoldMoments:
        """Compute the training split's sufficient statistics for fitting linear models."""
        return FoldMoments.measure(self.training, self.layout, list(TARGET_SCALES))

    def vectors(self) -> AbstractContextManager[VectorRows]:
        """Cache the training feature vectors and log prices for random forests."""
        return vector_rows(self.training, self.layout, "log")

    def binned(
        self, binning: BinningSettings = BinningSettings()
    ) -> AbstractContextManager[BinnedRows]:
        """Cache the binned training features and log prices for gradient boosting."""
        return binned_rows(self.training, self.layout, "log", binning)

    def price_test_rows(
        self, model: Callable[[np.ndarray], np.ndarray], transforms: Mapping[str, str]
    ) -> DataFrame:
        """Score the test split, adding ``actual_price`` and one price column per model output.

        ``transforms`` maps each output's column name, in order, to the target transform to invert.
        """
        predictions = prediction_column(self.rows.sparkSession, self.layout, model)
        price_exprs = {
            name: to_price(f"outputs[{i}]", transform)
            for i, (name, transform) in enumerate(transforms.items())
        }
        return project(
            self.test.withColumn("outputs", predictions),
            "*",
            actual_price=LABEL,
            **price_exprs,
        )

    def price_with_log_models(
        self, models: Sequence, names: Sequence[str]
    ) -> DataFrame:
        """Run ``price_test_rows`` with log-price models, adding one price column per model."""
        return self.price_test_rows(
            partial(predict_each, models), dict.fromkeys(names, "log1p")
        )
