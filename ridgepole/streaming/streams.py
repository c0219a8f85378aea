"""Helpers for reading Parquet folders as streams and running streaming queries.

These streams have no watermark because listings and scores can arrive weeks late and must still be
processed. State therefore never expires, so it is stored in RocksDB rather than on the heap and
holds keys rather than full house records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ridgepole.runtime import session_defaults, ship_package
from ridgepole.sources import files
from ridgepole.sources.tables import read_table

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamOptions:
    """Batch size, trigger and state partitioning options for a streaming query.

    Attributes:
        files_per_batch: maximum number of source files per micro-batch. Defaults to all new files.
        interval: processing-time trigger interval, such as "1 minute". If unset, the query
            processes the available data and stops, which suits scheduled jobs.
        state_partitions: number of state store partitions. It cannot change after the first run, so
            plan for growth. Defaults to the session's shuffle partitions if set, else its core count.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def read_stream(
    spark: SparkSession, path: str, schema: str, pace: StreamOptions
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert the file name to a glob.
        folder, separator, file_name = str(path).rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.parquet(str(path))


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys`` (all columns by default), keeping the first row seen.

    Streaming deduplication shuffles all rows with the same key to one task. Deduplicating each
    Arrow batch before the shuffle prevents skew when a row is redelivered many times.
    """
    keys = list(keys or stream_df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    ship_package(stream_df.sparkSession)
    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_folder: str,
    pace: StreamOptions,
) -> None:
    """Run a query from its checkpoint in ``output_folder`` until it catches up or is stopped."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with session_defaults(spark, _state_settings(spark)), _override_shuffle_partitions(
        spark, pace
    ):
        query = (
            writer.option("checkpointLocation", f"{output_folder}/progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame, output_folder: str, table_name: str, pace: StreamOptions
) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the table."""
    spark = stream_df.sparkSession
    path = f"{output_folder}/{table_name}"
    run_stream(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        output_folder,
        pace,
    )
    return read_table(spark, path, stream_df.schema.toDDL())


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, pace: StreamOptions
) -> Iterator[None]:
    original_partitions = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, pace.state_partitions or original_partitions)
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, original_partitions)


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults, which a query copies from the session at startup."""
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        _PARTITIONS: str(spark.sparkContext.defaultParallelism),
    }
