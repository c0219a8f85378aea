"""Queries that evaluate and compare the predictions of two models, A and B."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import project
from ridgepole.housing.columns import KEY, LABEL
from ridgepole.operators import behaviour
from ridgepole.operators.accuracy import accuracy, by_model, errors_by_decile
from ridgepole.operators.agreement import Pairing, density_grids
from ridgepole.operators.joins import join_lookup
from ridgepole.operators.scoring import evaluate_predictions, publish
from ridgepole.plans.comparison import (
    CELL_DOLLARS,
    GAP_BINS,
    run_accuracy_comparison,
    run_behaviour_comparison,
)
from ridgepole.plans.scoring import run_publishing
from ridgepole.queries.common import load_sales
from ridgepole.runtime import materialize, scratch_path
from ridgepole.sources.tables import load_table, table_path

LARGEST_DISAGREEMENTS = 100


def compare_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comparison job on actual sales and return the better model for each metric."""
    score_paths = (table_path(data_dir, f"scores_{model}") for model in "ab")
    return run_accuracy_comparison(spark, *score_paths, scratch_path(spark, "accuracy"))


def compare_model_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the comparison job on probe sets and return the models' agreement on each set."""
    path = table_path(data_dir, "probe_scores")
    report = run_behaviour_comparison(
        spark, path, path, scratch_path(spark, "behaviour")
    )
    return (
        behaviour.set_agreement(_matched_probes(spark, data_dir))
        if report is None
        else report
    )


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return model A's predictions, rounded to whole dollars."""
    return run_publishing(
        spark, table_path(data_dir, "scores_a"), scratch_path(spark, "published")
    )


def prediction_self_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's published predictions for error, interval coverage and crossed bounds."""
    scores = project(
        by_model(_load_scores(spark, data_dir)), "*", crossed="bound_low > bound_high"
    )
    published = publish(scores, "model_name", "crossed", actual="actual_price")
    return evaluate_predictions(
        published, "model_name", crossed_rows="count_if(crossed)"
    )


def accuracy_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE, MAPE and R-squared by model and neighborhood."""
    scores = by_model(_load_scores(spark, data_dir)).filter("actual_price > 0")
    neighborhoods = load_sales(spark, data_dir).select(KEY, "neighborhood")
    return accuracy(
        join_lookup(scores, neighborhoods, [KEY], "left"), "model_name", "neighborhood"
    )


def error_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics and interval coverage by actual price decile."""
    return errors_by_decile(by_model(_load_scores(spark, data_dir)), "model_name")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the models' predicted prices and interval widths."""
    return Pairing.of(**_load_scores(spark, data_dir), key=KEY).agreement()


def disagreement_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the differences in predicted price (A minus B)."""
    return Pairing.of(**_load_scores(spark, data_dir), key=KEY).gap_histogram(GAP_BINS)


def largest_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 houses with the largest absolute prediction gaps, with their main attributes."""
    pairing = Pairing.of(**_load_scores(spark, data_dir), key=KEY)
    top_gaps = materialize(pairing.largest_gaps(LARGEST_DISAGREEMENTS))
    columns = (KEY, "neighborhood", "overall_qual", "gr_liv_area", LABEL)
    houses = join_lookup(
        load_sales(spark, data_dir).select(*columns), top_gaps, [KEY], "left_semi"
    )
    return top_gaps.join(houses, KEY, "left")


def predicted_vs_actual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of each model vs. actual price and B vs. A, in place of scatter plots."""
    return density_grids(
        **_load_scores(spark, data_dir), key=KEY, cell_size=CELL_DOLLARS
    )


def label_probe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predictions for each probe with its segment: spread, outlier or pair."""
    matched = _matched_probes(spark, data_dir).drop("width_a", "width_b")
    return behaviour.label_segments(materialize(matched))


def probe_outlier_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the models' predictions for each outlier probe."""
    return behaviour.outlier_gaps(_matched_probes(spark, data_dir))


def probe_pair_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each probe pair's single change on each model's predicted price."""
    return behaviour.pair_effects(_matched_probes(spark, data_dir))


def probe_mean_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the price effect of each of the six changes across all probe sets, per model."""
    return behaviour.mean_pair_effects(probe_pair_effects(spark, data_dir))


def probe_agreement_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of B vs. A for probe prices and interval widths, by segment."""
    labelled = behaviour.label_segments(materialize(_matched_probes(spark, data_dir)))
    return behaviour.segment_density(labelled, CELL_DOLLARS)


def _load_scores(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {model: load_table(spark, data_dir, f"scores_{model}") for model in "ab"}


def _matched_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = load_table(spark, data_dir, "probe_scores")
    return behaviour.match_probes(
        *(scores.filter(f"model_name = '{model}'") for model in "ab")
    )
