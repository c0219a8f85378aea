"""Queries for CSV ingestion, CSV export and upserting listings into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgepole.operators import uploads
from ridgepole.plans.ingest import run_csv_export, run_ingest, run_merge
from ridgepole.queries.common import HEADLINE_COLUMNS, collapse_other_columns
from ridgepole.runtime import scratch_path
from ridgepole.sources.tables import load_catalog, load_table, table_path


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the uploaded files and return the accepted records."""
    lines_path, catalog_path = (
        table_path(data_dir, name) for name in ("listing_files", "column_catalog")
    )
    accepted_df = run_ingest(
        spark, lines_path, scratch_path(spark, "uploads"), catalog_path
    )
    return collapse_other_columns(
        accepted_df, ["file_id", "line_no", *HEADLINE_COLUMNS]
    )


def quarantined_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that failed to parse, with their rejection reasons."""
    lines_df = load_table(spark, data_dir, "listing_files")
    return uploads.rejected_lines(
        uploads.parse_lines(lines_df, load_catalog(spark, data_dir))
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types, exposing numeric columns that contain text."""
    return uploads.infer_field_types(load_table(spark, data_dir, "listing_files"))


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's missing and unknown columns, and whether it is still usable."""
    lines_df = load_table(spark, data_dir, "listing_files")
    return uploads.check_headers(lines_df, load_catalog(spark, data_dir))


def csv_handoff_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales to CSV and read them back; the round trip should be lossless."""
    sales_path, catalog_path = (
        table_path(data_dir, name) for name in ("house_sales", "column_catalog")
    )
    reloaded_df = run_csv_export(
        spark, sales_path, scratch_path(spark, "handoff"), catalog_path
    )
    return collapse_other_columns(reloaded_df, HEADLINE_COLUMNS)


def merge_sold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sold listings into the sales and return every row with its merge action."""
    sales_path, listings_path = (
        table_path(data_dir, name) for name in ("house_sales", "listings")
    )
    merged_df = run_merge(
        spark, sales_path, listings_path, scratch_path(spark, "merged")
    )
    return collapse_other_columns(
        merged_df, [*HEADLINE_COLUMNS, "merge_action", "submission_id"]
    )
