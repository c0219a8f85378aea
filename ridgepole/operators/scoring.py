"""Model scoring and prediction formatting. None of these operators shuffle the input rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgepole.functions.sql import aggregate, literal, project, quote, stack
from ridgepole.functions.statistics import (
    coverage_pct,
    rounded_percent,
    to_price,
    whole,
)
from ridgepole.models.bundle import INTERVAL_LEVELS, SUBMODELS, Bundle
from ridgepole.models.layout import FeatureLayout, matrix_to_arrow
from ridgepole.runtime import ship_package

ESTIMATE_COLUMNS = ("estimate", "bound_low", "bound_high")
MAX_MODEL_BYTES = 512 * 2**20


def broadcast_model(spark: SparkSession, model: Callable) -> Callable:
    """Broadcast the model and return a callable proxy. Raises if it exceeds the size limit."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MAX_MODEL_BYTES:
        raise ValueError(
            f"The model has {len(pickled):,} bytes; {MAX_MODEL_BYTES:,} can be served"
        )
    ship_package(spark)
    broadcast = spark.sparkContext.broadcast(pickled)
    return lambda features: _load_broadcast_model(broadcast.value)(features)


def prediction_column(
    spark: SparkSession,
    layout: FeatureLayout,
    model: Callable[[np.ndarray], np.ndarray],
    inputs: str = "inputs",
) -> Column:
    """Build an array column from a model that maps a feature matrix to one vector per row."""
    predict = broadcast_model(spark, model)

    def predict_batch(batch: pa.Array) -> pa.Array:
        return matrix_to_arrow(predict(layout.expand(batch)))

    return F.arrow_udf(predict_batch, "array<double>")(F.expr(inputs))


def predict_each(models: Sequence, features: np.ndarray) -> np.ndarray:
    """Return a prediction matrix with one column per model."""
    return np.column_stack([model.predict(features) for model in models])


def estimate(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the unrounded price ``estimate`` to raw rows, plus bounds if the bundle has intervals."""
    return make_scorer(rows.sparkSession, rows.columns, {"": bundle})(rows)


def make_scorer(
    spark: SparkSession, columns: Collection[str], bundles: Mapping[str, Bundle]
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable ``estimate`` function for DataFrames with the given columns.

    ``bundles`` is keyed by output column prefix. The models are broadcast once and share a single
    round trip to the Python workers.
    """
    outputs = {
        f"_outputs_{name}": _bundle_output_column(spark, columns, b)
        for name, b in bundles.items()
    }
    price_exprs = {
        prefix + name: to_price(f"{quote(output)}[{i}]", bundle.target_transform)
        for output, (prefix, bundle) in zip(outputs, bundles.items())
        for i, name in enumerate(
            ESTIMATE_COLUMNS if bundle.has_intervals else ESTIMATE_COLUMNS[:1]
        )
    }
    return lambda rows: project(rows.withColumns(outputs), *rows.columns, **price_exprs)


def score_with_bundles(
    rows: DataFrame, bundles: Sequence[Bundle], *passthrough_cols: str
) -> DataFrame:
    """Return one prediction per raw row and ``bundle``, with null bounds if it has no intervals."""
    bundles_by_prefix = {f"_{i}_": bundle for i, bundle in enumerate(bundles)}
    scored_df = make_scorer(rows.sparkSession, rows.columns, bundles_by_prefix)(rows)

    def get_price_exprs(prefix: str) -> list[str]:
        columns = scored_df.columns
        return [
            prefix + c if prefix + c in columns else "double(NULL)"
            for c in ESTIMATE_COLUMNS
        ]

    estimates = (
        (literal(bundle.name), *get_price_exprs(prefix))
        for prefix, bundle in bundles_by_prefix.items()
    )
    return scored_df.selectExpr(
        *passthrough_cols, stack(("bundle", *ESTIMATE_COLUMNS), estimates)
    )


def publish(
    estimates_df: DataFrame, *passthrough_cols: str, actual: str | None = None
) -> DataFrame:
    """Round estimates to whole dollars, swap inverted bounds and add errors against ``actual``.

    Interval columns appear only if the estimates have bounds, and error columns only if
    ``actual`` is given. The interval width is computed before rounding.
    """
    columns = {"predicted_price": whole("estimate")}
    if "bound_low" in estimates_df.columns:
        has_bounds = "bound_low IS NOT NULL AND bound_high IS NOT NULL"
        columns |= {
            "price_lower": whole(
                f"if({has_bounds}, least(bound_low, bound_high), NULL)"
            ),
            "price_upper": whole(
                f"if({has_bounds}, greatest(bound_low, bound_high), NULL)"
            ),
            "interval_width": whole("abs(bound_high - bound_low)"),
        }
    if actual:
        error = f"try_subtract({columns['predicted_price']}, {actual})"
        error_pct = rounded_percent(f"abs(double({error}))", actual, 2)
        columns |= {
            "actual_price": actual,
            "price_error": error,
            "error_pct": f"if({actual} > 0, {error_pct}, NULL)",
        }
    return project(estimates_df, *passthrough_cols, **columns)


def evaluate_predictions(
    predictions_df: DataFrame, *keys: str, **extra_metrics: str
) -> DataFrame:
    """Compute MAE, MAPE and interval coverage of ``publish`` output with a known actual price."""
    valid_price = "if(actual_price > 0, actual_price, NULL)"
    metrics = {
        "row_count": "count(*)",
        "priced_rows": f"count({valid_price})",
        "mae": "avg(if(actual_price > 0, abs(double(price_error)), NULL))",
        "mape": "avg(error_pct)",
    }
    if "price_lower" in predictions_df.columns:
        metrics["interval_rows"] = (
            "count_if(actual_price > 0 AND price_lower IS NOT NULL)"
        )
        metrics["coverage_pct"] = coverage_pct(
            valid_price, "price_lower", "price_upper"
        )
    return aggregate(predictions_df, *keys, **metrics, **extra_metrics)


@lru_cache(maxsize=4)
def _load_broadcast_model(model: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """Deserialize a broadcast model, cached per Python worker across batches and tasks."""
    return cloudpickle.loads(model)


def _bundle_output_column(
    spark: SparkSession, columns: Collection[str], bundle: Bundle
) -> Column:
    models = [bundle.submodels[name] for name in SUBMODELS[bundle.interval_kind]]
    if bundle.interval_kind == "distribution":
        model = partial(models[0].quantiles, levels=(0.5, *INTERVAL_LEVELS))
    else:
        model = partial(predict_each, models)
    return prediction_column(
        spark, bundle.encoder.layout, model, bundle.encoder.inputs_sql(columns)
    )
