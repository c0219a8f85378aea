"""Queries that train, tune and evaluate models on the house sales data."""

from __future__ import annotations

from collections.abc import Mapping
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import literal, project
from ridgepole.functions.statistics import TARGET_SCALES
from ridgepole.housing.columns import KEY
from ridgepole.housing.examples import Examples
from ridgepole.models.boosting import fit_boosters
from ridgepole.models.bundle import INTERVAL_LEVELS
from ridgepole.models.distribution import QUANTILES, fit_distribution
from ridgepole.models.forest import ForestSettings, fit_forest
from ridgepole.models.growth import BoosterSettings
from ridgepole.models.search import (
    Search,
    SearchBudget,
    search_boosters,
    search_forests,
    tune_penalty,
)
from ridgepole.operators.accuracy import accuracy
from ridgepole.plans import training
from ridgepole.plans.end_to_end import run_all
from ridgepole.plans.study import run_study
from ridgepole.queries.common import load_examples, store_features
from ridgepole.runtime import scratch_path, small_table
from ridgepole.sources.tables import table_path

# Default hyperparameter search budget. Boosters use their full sampled size. Forests are capped
# because they would otherwise grow with the training data until they are too large to serve.
QUERY_BUDGET = SearchBudget(candidates=4, forest_trees=10, forest_depth=10)


def train_and_select_model(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUERY_BUDGET
) -> DataFrame:
    """Run the training job and return its leaderboard."""
    features = store_features(spark, data_dir)
    return training.run_training(spark, features, scratch_path(spark, "model"), budget)


def train_distribution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the distribution model and return metrics for its log and raw target variants."""
    features = store_features(spark, data_dir)
    return training.run_distribution_training(
        spark, features, scratch_path(spark, "distribution")
    )


def run_end_to_end(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUERY_BUDGET
) -> DataFrame:
    """Run the full pipeline, compare both models and return the better one's predictions."""
    return run_all(
        spark,
        table_path(data_dir, "house_sales"),
        scratch_path(spark, "run"),
        catalog_path=table_path(data_dir, "column_catalog"),
        bases_path=table_path(data_dir, "probe_bases"),
        overrides_path=table_path(data_dir, "scenario_overrides"),
        budget=budget,
        second_model=True,
    )


def run_two_model_study(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUERY_BUDGET
) -> DataFrame:
    """Run the two-model study and return both models' predictions for every sale and probe."""
    return run_study(
        spark,
        table_path(data_dir, "house_sales"),
        table_path(data_dir, "probe_bases"),
        table_path(data_dir, "scenario_overrides"),
        scratch_path(spark, "study"),
        catalog_path=table_path(data_dir, "column_catalog"),
        budget=budget,
    )


def fit_linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares baseline on log price and return test set predictions."""
    examples = load_examples(spark, data_dir)
    return _predict_test_prices(
        examples, examples.moments().regression("log").least_squares()
    )


def holdout_error_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares baseline's test set metrics for each neighborhood."""
    examples = load_examples(spark, data_dir, "neighborhood")
    model = examples.moments().regression("log").least_squares()
    predictions_df = examples.price_with_log_models([model], ["estimate"])
    return accuracy(predictions_df, "neighborhood", count="test_rows")


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the baseline and return the log RMSE of each fold."""
    splits = load_examples(spark, data_dir).moments().rotations("log")
    errors = {
        fold: val.rmse(train.least_squares()) for fold, (train, val) in splits.items()
    }
    cv_rmse = fmean(errors.values())
    return small_table(
        spark,
        [
            (k, train.rows, val.rows, errors[k], cv_rmse)
            for k, (train, val) in splits.items()
        ],
        "fold int, fit_rows bigint, held_rows bigint, fold_rmse double, cv_rmse double",
    )


def log_target_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's test set metrics when trained on raw and on log prices."""
    examples = load_examples(spark, data_dir)
    moments = examples.moments()
    candidates = [
        training.Contender("linear", scale, moments.regression(scale).least_squares())
        for scale in TARGET_SCALES
    ]
    metrics = dict(
        zip(TARGET_SCALES, training.measure_on_test_rows(examples, candidates))
    )
    delta = metrics["raw"]["rmse"] - metrics["log"]["rmse"]
    return small_table(
        spark,
        [
            (scale, *scores.values(), delta, delta > 0)
            for scale, scores in metrics.items()
        ],
        f"target_scale string, {training.METRICS_SCHEMA}, rmse_delta double, log_helps boolean",
    )


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated log RMSE for each ridge alpha."""
    search, _ = tune_penalty(load_examples(spark, data_dir).moments(), "log", "ridge")
    return _search_table(spark, search, "alpha double")


def lasso_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated log RMSE for each lasso alpha."""
    search, _ = tune_penalty(load_examples(spark, data_dir).moments(), "log", "lasso")
    return _search_table(spark, search, "alpha double")


def fit_tuned_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a ridge model and return test set predictions for the best alpha."""
    examples = load_examples(spark, data_dir)
    search, model = tune_penalty(examples.moments(), "log", "ridge")
    return _predict_test_prices(
        examples, model, alpha=literal(search.best_settings["alpha"])
    )


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best lasso model's standardised weights, flagging nonzero ones as selected."""
    examples = load_examples(spark, data_dir)
    moments = examples.moments()
    search, model = tune_penalty(moments, "log", "lasso")
    weights = zip(
        examples.encoder.features, model.weights * moments.regression("log").deviations
    )
    return small_table(
        spark,
        [
            (name, search.best_settings["alpha"], weight, bool(weight))
            for name, weight in weights
        ],
        "predictor string, alpha double, weight double, selected boolean",
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on log price and return test set predictions."""
    examples = load_examples(spark, data_dir)
    with examples.vectors() as train_data:
        return _predict_test_prices(examples, fit_forest(train_data, ForestSettings()))


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on log price and return test set predictions."""
    examples = load_examples(spark, data_dir)
    with examples.binned() as train_data:
        return _predict_test_prices(
            examples, *fit_boosters(train_data, BoosterSettings())
        )


def forest_random_search(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUERY_BUDGET
) -> DataFrame:
    """Run a random search over forest hyperparameters and return cross-validated log RMSEs."""
    with load_examples(spark, data_dir).vectors() as train_data:
        search = search_forests(train_data, budget)
    return _search_table(
        spark,
        search,
        "tree_count int, max_depth int, min_leaf_rows int, feature_share string",
        {"trees_used": "tree_count", "depth_used": "max_depth"},
    )


def booster_random_search(
    spark: SparkSession, data_dir: str, budget: SearchBudget = QUERY_BUDGET
) -> DataFrame:
    """Run a random search over booster hyperparameters and return cross-validated log RMSEs."""
    with load_examples(spark, data_dir).binned() as train_data:
        search = search_boosters(train_data, budget)
    return _search_table(
        spark,
        search,
        "tree_count int, learning_rate double, max_depth int, row_share double, "
        "feature_share double, l1_penalty double, l2_penalty double",
        {"trees_used": "tree_count"},
    )


def fit_quantile_boosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted test set predictions with a 90% interval from two quantile boosters."""
    examples = load_examples(spark, data_dir)
    with examples.binned() as train_data:
        boosters = fit_boosters(train_data, BoosterSettings(), (None, *INTERVAL_LEVELS))
    return project(
        examples.price_with_log_models(boosters, ["predicted_price", "low", "high"]),
        KEY,
        "actual_price",
        "predicted_price",
        price_lower="least(low, high)",
        price_upper="greatest(low, high)",
    )


def fit_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one distribution model and predict the mean price and five quantiles per test sale."""
    examples = load_examples(spark, data_dir)
    trees = fit_distribution(examples.training, examples.layout, "log")
    output_columns = ["mean_price", *QUANTILES]
    levels = list(QUANTILES.values())
    predictions_df = examples.price_test_rows(
        lambda x: np.column_stack([trees.predict(x), trees.quantiles(x, levels)]),
        dict.fromkeys(output_columns, "log1p"),
    )
    return predictions_df.select(KEY, "actual_price", *output_columns)


def _predict_test_prices(examples: Examples, model, **constants: str) -> DataFrame:
    df = examples.price_with_log_models([model], ["price"])
    return project(
        df, KEY, **constants, actual_price="actual_price", predicted_price="price"
    )


def _search_table(
    spark: SparkSession,
    search: Search,
    drawn_schema: str,
    used: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per candidate. ``used`` maps extra columns to applied hyperparameters."""
    used = used or {}
    candidates = zip(search.drawn, search.applied, search.cv_rmse)
    rows = (
        (
            i,
            *sampled.values(),
            *(applied[name] for name in used.values()),
            rmse,
            i == search.best,
        )
        for i, (sampled, applied, rmse) in enumerate(candidates)
    )
    columns = ["candidate int", drawn_schema, *(f"{name} int" for name in used)]
    return small_table(
        spark, rows, ", ".join([*columns, "cv_rmse double, is_best boolean"])
    )
