"""Queries that run each streaming job until it has consumed its input in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgepole.runtime import scratch_path
from ridgepole.sources.tables import table_path
from ridgepole.streaming.ingest import stream_uploads
from ridgepole.streaming.monitoring import stream_accuracy, stream_gaps, stream_unseen
from ridgepole.streaming.valuation import stream_scores, stream_valuations


def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the listings stream with the booster, emitting one prediction per submission."""
    listings_path = table_path(data_dir, "listings")
    output_path = scratch_path(spark, "stream-scores")
    return stream_scores(spark, listings_path, data_dir, output_path, "booster")


def stream_upsert_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the booster's valuations and return the latest one for each listed house."""
    listings_path = table_path(data_dir, "listings")
    output_path = scratch_path(spark, "stream-valuations")
    valuations_df = stream_valuations(
        spark, listings_path, data_dir, output_path, "booster"
    )
    return valuations_df.drop("submitted_at", "interval_width")


def stream_ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads as a stream and return each file's line counts by parse status."""
    lines_path, catalog_path = (
        table_path(data_dir, name) for name in ("listing_files", "column_catalog")
    )
    return stream_uploads(
        spark, lines_path, scratch_path(spark, "stream-uploads"), catalog_path
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics and interval coverage for both models."""
    score_paths = (table_path(data_dir, f"scores_{model}") for model in "ab")
    return stream_accuracy(spark, *score_paths, scratch_path(spark, "stream-accuracy"))


def stream_model_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction differences for houses that both models scored at most 24 hours apart."""
    score_paths = (table_path(data_dir, f"scores_{model}") for model in "ab")
    return stream_gaps(spark, *score_paths, scratch_path(spark, "stream-gaps"))


def stream_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily submissions for each categorical level outside the booster's vocabulary."""
    listings_path = table_path(data_dir, "listings")
    output_path = scratch_path(spark, "stream-unseen")
    return stream_unseen(spark, listings_path, data_dir, output_path, "booster")
