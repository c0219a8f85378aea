"""Model explainability queries. These use the saved booster unless stated otherwise."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import literal
from ridgepole.housing.columns import KEY, LABEL
from ridgepole.models.boosting import fit_boosters
from ridgepole.models.bundle import Bundle
from ridgepole.models.growth import BoosterSettings
from ridgepole.operators import attribution
from ridgepole.operators.scoring import prediction_column, predict_each
from ridgepole.operators.submissions import deduplicate_submissions
from ridgepole.plans import explanation
from ridgepole.queries.common import load_examples, load_listings, load_sales
from ridgepole.runtime import materialize, scratch_path, small_table, spread
from ridgepole.sources.bundles import load_bundle, save_bundle
from ridgepole.sources.tables import table_path

# Tolerance for sampled feature importance: a relative error plus an absolute error in log space.
SAMPLING_ERROR = (0.05, 0.0005)

_ATTRIBUTION_COLUMNS = ("feature", "feature_value", "attribution", "base_value")


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the explanation job on all sales and return the features ranked by importance."""
    sales_path = table_path(data_dir, "house_sales")
    output_dir = scratch_path(spark, "explanation")
    return explanation.run_explanation(
        spark, sales_path, data_dir, output_dir, "booster"
    )


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact log-price SHAP values for each sale and each feature the model uses."""
    bundle, encoded = _encoded_sales(spark, data_dir)
    return attribution.attributions(encoded, bundle, KEY).select(
        KEY, *_ATTRIBUTION_COLUMNS
    )


def approx_attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature importance from a sample sized to meet ``SAMPLING_ERROR``."""
    bundle = load_bundle(spark, data_dir, "booster")
    sales = load_sales(spark, data_dir)
    return attribution.sampled_importance(sales, bundle, KEY, *SAMPLING_ERROR)


def attribution_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP summary plot data for 500 sampled sales and the top 15 features overall."""
    bundle, encoded = _encoded_sales(spark, data_dir)
    importance = attribution.Importance.measure(encoded, bundle)
    return explanation.summary_sample(load_sales(spark, data_dir), bundle, importance)


def exemplar_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the typical, the most expensive and the most underpredicted sale."""
    bundle = load_bundle(spark, data_dir, "booster")
    return explanation.exemplar_sales(load_sales(spark, data_dir), bundle)


def exemplar_waterfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 12-bar waterfall from the base value to each exemplar's prediction."""
    bundle = load_bundle(spark, data_dir, "booster")
    sales = load_sales(spark, data_dir)
    exemplars = materialize(explanation.exemplar_sales(sales, bundle))
    return explanation.exemplar_waterfalls(sales, bundle, exemplars)


def listing_waterfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 12-bar waterfall from the base value to each submission's prediction."""
    bundle = load_bundle(spark, data_dir, "booster")
    listings = deduplicate_submissions(
        load_listings(spark, data_dir), bundle.encoder.rules.sources
    )
    encoded = bundle.encoder.encode(listings, "submission_id")
    return attribution.waterfalls(encoded, bundle, "submission_id")


def attribution_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP dependence curves for the top feature, overall quality and house age."""
    bundle, encoded = _encoded_sales(spark, data_dir)
    top_feature = attribution.Importance.measure(encoded, bundle).ranked[0]
    curves = attribution.dependence(
        encoded, bundle, [top_feature, "overall_qual", "house_age"]
    )
    feature_col, value_col, *stat_cols = curves.columns
    return curves.selectExpr(
        feature_col,
        value_col,
        f"feature = {literal(top_feature)} AS is_top",
        *stat_cols,
    )


def feature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pairwise feature interactions over all sales."""
    sales_path = table_path(data_dir, "house_sales")
    output_path = scratch_path(spark, "interactions")
    return explanation.run_interactions(
        spark, sales_path, data_dir, output_path, "booster"
    )


def importance_vs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's importance to its correlation with the sale price."""
    bundle, encoded = _encoded_sales(spark, data_dir)
    return attribution.importance_beside_correlation(encoded, bundle, LABEL)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predictor's weight and mean absolute attribution in the least-squares baseline."""
    examples = load_examples(spark, data_dir)
    encoder = examples.encoder
    model = examples.moments().regression("log").least_squares()
    bundle = Bundle("linear", "log1p", "none", encoder, {"point": model})
    encoded = encoder.encode(spread(load_sales(spark, data_dir), KEY))
    ranking = attribution.Importance.measure(encoded, bundle).table(spark)
    weight_rows = zip(encoder.features, model.weights, model.means)
    weights = small_table(
        spark, weight_rows, "feature string, weight double, train_mean double"
    )
    return weights.join(ranking, "feature").selectExpr(
        *("feature AS predictor", "weight", "train_mean", "mean_abs_attribution"),
        f"{literal(model.base_value)} AS base_value",
    )


def explain_trained_booster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a booster, then compute its log-price SHAP values on the test set."""
    examples = load_examples(spark, data_dir)
    with examples.binned() as binned_rows:
        (booster,) = fit_boosters(binned_rows, BoosterSettings())
    bundle = Bundle("booster", "log1p", "none", examples.encoder, {"point": booster})
    save_bundle(spark, bundle, scratch_path(spark, "bundle"))
    predictions = prediction_column(
        spark, examples.layout, partial(predict_each, [booster])
    )
    scored_test = examples.test.withColumn("log_prediction", predictions[0])
    attributions = attribution.attributions(scored_test, bundle, KEY, "log_prediction")
    return attributions.select(KEY, *_ATTRIBUTION_COLUMNS, "log_prediction").fillna(
        0.0, "feature_value"
    )


def _encoded_sales(spark: SparkSession, data_dir: str) -> tuple[Bundle, DataFrame]:
    bundle = load_bundle(spark, data_dir, "booster")
    return bundle, bundle.encoder.encode(
        spread(load_sales(spark, data_dir), KEY), KEY, LABEL
    )
