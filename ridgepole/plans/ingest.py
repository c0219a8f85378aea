"""Jobs that ingest house records from uploads and listings, and export tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgepole.housing.columns import KEY, LABEL
from ridgepole.operators.submissions import (
    SUBMISSION_ORDER,
    to_merged_schema,
    build_sale_upserts,
)
from ridgepole.operators.uploads import accepted_rows, parse_lines, rejected_lines
from ridgepole.runtime import run_concurrently, scratch_scope, spread
from ridgepole.sources import files
from ridgepole.sources.csv_files import read_csv_lines, read_literal_csv, write_csv
from ridgepole.sources.tables import (
    SCHEMAS,
    read_catalog,
    read_houses,
    read_table,
    write_table,
)
from ridgepole.sources.versions import (
    commit_snapshot,
    live_versions,
    read_upserted,
    upsert,
)


def run_ingest(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    catalog_path: str | None = None,
) -> DataFrame:
    """Parse uploads, given as a folder of CSV files or as a Parquet table of their lines.

    Writes each parsed line once to ``lines``, partitioned by ``status``, and the rejected lines to
    ``quarantine``. Returns the accepted house records.
    """
    catalog = read_catalog(spark, catalog_path)
    with scratch_scope(spark):
        parsed_df = parse_lines(_read_lines(spark, input_path), catalog)
        stored_df = write_table(parsed_df, f"{output_folder}/lines", partition="status")
    write_table(rejected_lines(stored_df), f"{output_folder}/quarantine")
    return accepted_rows(stored_df)


def run_csv_export(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    catalog_path: str | None = None,
) -> DataFrame:
    """Export house records as CSV with the catalog's headers, and return the data read back."""
    houses_df = read_houses(spark, input_path)
    headers = read_catalog(spark, catalog_path).headers
    write_csv(spread(houses_df), output_path, headers)
    return read_literal_csv(spark, output_path, houses_df.schema, headers)


def run_merge(
    spark: SparkSession, sales_path: str, listings_path: str, table_folder: str
) -> DataFrame:
    """Upsert sold listings into the versioned ``sales`` table, initialized from ``sales_path``.

    Only the changed rows are written, and sold listings without an order_id are added to
    ``quarantine``. The merge is idempotent, and an interrupted merge leaves the table unchanged.
    """
    target_path = f"{table_folder}/sales"
    quarantine_path = f"{table_folder}/quarantine"
    listings_df = read_table(spark, listings_path, SCHEMAS["listings"])
    null_key_df = listings_df.filter(f"{KEY} IS NULL AND {LABEL} > 0")

    def upsert_sales() -> None:
        if not live_versions(spark, target_path):
            sales_df = read_table(spark, sales_path, SCHEMAS["house_sales"])
            commit_snapshot(to_merged_schema(spread(sales_df, KEY)), target_path)
        upserts_df = build_sale_upserts(read_merged(spark, table_folder), listings_df)
        upsert(upserts_df, target_path, [KEY], SUBMISSION_ORDER)

    def quarantine_null_keys() -> None:
        upsert(null_key_df, quarantine_path, ["submission_id"], ["received_at"])

    with scratch_scope(spark):
        run_concurrently(spark, [upsert_sales, quarantine_null_keys])
    return read_merged(spark, table_folder)


def read_merged(spark: SparkSession, table_folder: str) -> DataFrame | None:
    """Read the current sales table written by ``run_merge``, or return None if it has never run."""
    return read_upserted(spark, f"{table_folder}/sales", [KEY], SUBMISSION_ORDER)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    if str(path).endswith(".parquet") or files.glob_paths(spark, f"{path}/*.parquet"):
        return read_table(spark, path, SCHEMAS["listing_files"])
    return read_csv_lines(spark, path)
