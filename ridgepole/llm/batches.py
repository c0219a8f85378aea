"""Helpers to run NumPy code on size-limited Arrow batches and materialize intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache, partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgepole.llm.documents import sanitize_text
from ridgepole.runtime import (
    freeze_worker_modules,
    materialize,
    scratch_scope,
    session_defaults,
    ship_package,
)

SLICE_BYTES = 2**20

# Shuffle files are not needed after materialization, so clean them up immediately. Several copies
# of each Arrow batch are held off-heap, so cap the batch size at a few slices.
_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}
_BYTE_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    with session_defaults(rows.sparkSession, _STORE_SETTINGS):
        return materialize(rows)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete intermediate tables on exit. Yields a ``store`` whose output outlives the block."""
    with scratch_scope(spark) as in_parent_scope:
        yield partial(in_parent_scope, store)


@lru_cache(maxsize=1)
def kept_for_step(make: Callable, argument: Hashable) -> Any:
    """Return ``make(argument)``, cached per Python worker across tasks until the step changes."""
    return make(argument)


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to each partition's batch slices; it yields column lists matching ``schema``.

    A slice holds about ``slice_bytes`` of text, plus at most one row of any length.
    """
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    step = uuid.uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _reset_worker_on_step_change(step)
        for columns in work(_split_batches(batches, slice_bytes)):
            arrays = list(map(_to_arrow_array, columns, arrow_schema.types))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def map_batches(
    rows: DataFrame,
    work: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``work`` to the columns of each slice; it returns columns matching ``schema``."""
    return map_partitions(
        rows, lambda batches: (work(*b.columns) for b in batches), schema, slice_bytes
    )


def map_records(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition's tuple iterator; it yields tuples matching ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        records = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        buffer, buffer_bytes = [], 0
        for record in work(records):
            buffer.append(record)
            buffer_bytes += sum(
                len(v) + 8 if isinstance(v, (str, bytes)) else 8 for v in record
            )
            if buffer_bytes >= SLICE_BYTES:
                yield list(zip(*buffer))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_partitions(rows, process_partition, schema)


def batch_udf_column(
    spark: SparkSession, work: Callable[..., np.ndarray], kind: str, *inputs: Column
) -> Column:
    """Apply ``work`` to slices of ``inputs`` as an Arrow UDF. Other columns stay in the JVM."""
    ship_package(spark)
    step = uuid.uuid4().hex

    def compute(*columns: pa.Array) -> pa.Array:
        _reset_worker_on_step_change(step)
        batch = pa.record_batch(
            {str(index): column for index, column in enumerate(columns)}
        )
        values = np.concatenate(
            [work(*b.columns) for b in _split_batches([batch], SLICE_BYTES)]
        )
        _release_memory()
        return pa.array(values)

    return F.arrow_udf(compute, kind)(*inputs)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter documents with a vectorized predicate on the ``text`` column."""
    return docs.where(
        batch_udf_column(docs.sparkSession, predicate, "boolean", sanitize_text("text"))
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment ``values[bounds[i]:bounds[i + 1]]``."""
    return np.diff(counts_to_offsets(values)[bounds])


@lru_cache(maxsize=1)
def _reset_worker_on_step_change(step: str) -> None:
    """Clear the worker's state from the previous step. Runs once each time ``step`` changes."""
    kept_for_step.cache_clear()
    freeze_worker_modules()
    _release_memory()


def _release_memory() -> None:
    """Release unused memory to the OS. Otherwise Arrow and NumPy each retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in _BYTE_TYPES:
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(counts_to_offsets(row_bytes)[:-1] // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _to_arrow_array(column: Sequence, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
