"""Streaming ingestion of uploaded CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgepole.operators import uploads
from ridgepole.runtime import run_concurrently, materialize, scratch_scope
from ridgepole.sources.tables import SCHEMAS, read_catalog, read_optional, write_table
from ridgepole.streaming.streams import (
    AVAILABLE_NOW,
    StreamOptions,
    read_stream,
    run_stream,
)


def stream_uploads(
    spark: SparkSession,
    lines_path: str,
    output_folder: str,
    catalog_path: str | None = None,
    pace: StreamOptions = AVAILABLE_NOW,
) -> DataFrame | None:
    """Append valid lines to ``houses``, invalid ones to ``quarantine``; return the ``files`` audit table.

    All lines of an upload must arrive in the same micro-batch. Each micro-batch overwrites its own
    partition of each table, so replaying a batch after a restart is idempotent.
    """
    catalog = read_catalog(spark, catalog_path)

    @scratch_scope(spark)
    def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(uploads.parse_lines(lines_df, catalog))
        tables = {
            "houses": uploads.accepted_rows(parsed_df),
            "quarantine": uploads.rejected_lines(parsed_df),
            "files": uploads.count_line_statuses(lines_df, parsed_df),
        }
        paths = (f"{output_folder}/{name}/batch_no={batch_id}" for name in tables)
        run_concurrently(
            spark, [partial(write_table, *args) for args in zip(tables.values(), paths)]
        )

    stream_df = read_stream(spark, lines_path, SCHEMAS["listing_files"], pace)
    run_stream(
        spark, stream_df.writeStream.foreachBatch(ingest_batch), output_folder, pace
    )
    audit_df = read_optional(spark, f"{output_folder}/files")
    return None if audit_df is None else audit_df.drop("batch_no")
