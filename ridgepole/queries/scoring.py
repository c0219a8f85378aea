"""Queries for scoring listings with the saved models and checking feature alignment."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import literal, project
from ridgepole.models.bundle import Bundle
from ridgepole.operators.scoring import score_with_bundles, publish
from ridgepole.operators.submissions import deduplicate_submissions
from ridgepole.operators.validation import alignment_findings, batch_alignment
from ridgepole.plans.scoring import run_context_scoring, run_file_scoring, run_scoring
from ridgepole.queries.common import load_listings
from ridgepole.runtime import run_concurrently, scratch_path
from ridgepole.sources.bundles import load_bundle, load_bundles, save_bundle
from ridgepole.sources.tables import table_path


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listings with the booster, returning a price, a 90% interval and the error if known."""
    listings_path = table_path(data_dir, "listings")
    output_path = scratch_path(spark, "scored")
    return run_scoring(spark, listings_path, data_dir, output_path, "booster")


def score_listings_by_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listings with the distribution forest, using its median as the point prediction."""
    listings_path = table_path(data_dir, "listings")
    output_path = scratch_path(spark, "scored")
    return run_scoring(spark, listings_path, data_dir, output_path, "forest")


def score_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run file-to-file scoring on the uploads with the compact model (point predictions only)."""
    lines_path, catalog_path = (
        table_path(data_dir, name) for name in ("listing_files", "column_catalog")
    )
    output_path = scratch_path(spark, "scored-files")
    return run_file_scoring(
        spark, lines_path, data_dir, output_path, "compact", catalog_path
    )


def score_with_pretrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five price quantiles per listing with the frozen booster and all sales as context."""
    listings_path, sales_path = (
        table_path(data_dir, name) for name in ("listings", "house_sales")
    )
    output_path = scratch_path(spark, "scored-in-context")
    return run_context_scoring(
        spark, listings_path, sales_path, data_dir, output_path, "booster"
    )


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model bundle, then score every submission with it."""

    def save_and_reload(bundle: Bundle) -> Bundle:
        bundle_dir = scratch_path(spark, "bundle")
        save_bundle(spark, bundle, bundle_dir)
        return load_bundle(spark, bundle_dir)

    original_bundles = load_bundles(spark, data_dir).values()
    bundles = run_concurrently(
        spark, [partial(save_and_reload, bundle) for bundle in original_bundles]
    )
    source_columns = bundles[0].encoder.rules.sources
    listings_df = deduplicate_submissions(
        load_listings(spark, data_dir), source_columns
    )
    interval_kinds_sql = literal(
        {bundle.name: bundle.interval_kind for bundle in bundles}
    )
    predictions_df = score_with_bundles(listings_df, bundles, "submission_id")
    annotated_df = project(
        predictions_df, "*", interval_kind=f"{interval_kinds_sql}[bundle]"
    )
    return publish(annotated_df, "bundle", "submission_id", "interval_kind").drop(
        "interval_width"
    )


def align_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's encoded feature values, exactly as the booster receives them."""
    encoder = load_bundle(spark, data_dir, "booster").encoder
    listings_df = deduplicate_submissions(
        load_listings(spark, data_dir), encoder.rules.sources
    )
    return encoder.feature_values(listings_df, "submission_id")


def batch_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the booster's absent indicators and unseen categorical levels per listing batch."""
    encoder = load_bundle(spark, data_dir, "booster").encoder
    columns = ["batch_id", *encoder.rules.coded]
    listings_df = deduplicate_submissions(load_listings(spark, data_dir), columns)
    return batch_alignment(listings_df, encoder, "batch_id")


def listing_alignment_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booster features absent from all listings and unseen levels dropped in encoding."""
    encoder = load_bundle(spark, data_dir, "booster").encoder
    return alignment_findings(load_listings(spark, data_dir), encoder)
