"""Session-level helpers for scratch storage, parallelism and size-limited collects."""

from __future__ import annotations

import gc
import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgepole.sources import files

# On wide rows, whole-stage codegen produces one huge method that the JVM takes many seconds to
# JIT-compile, or never compiles at all. Fall back to per-operator codegen for those stages.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "2500"}

MERGE_FAN_IN = 32
_SMALL_BYTES_PER_CORE = 2 * 2**20
_LARGE_BYTES_PER_CORE = 64 * 2**20
# Rows take several times as many bytes in a shuffle as in Parquet.
_STORED_BYTES_PER_TASK = 4 * 2**20
_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()
_default_ref_counts = Counter()
_temporary_folders: dict[str, str] = {}
_config_lock = threading.Lock()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a SparkSession with tuned defaults. The jobs also run without them."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        **WIDE_ROW_SETTINGS,
    }
    builder = SparkSession.builder.appName("ridgepole").config(map=defaults | settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys until the last thread using them exits the block."""
    with _config_lock:
        keys = [
            k
            for k in settings
            if (spark, k) in _default_ref_counts or not spark.conf.get(k, None)
        ]
        for key in keys:
            _default_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _config_lock:
            for key in keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a folder that lasts until it ends; a cluster has to
    name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = files.create_temporary_folder(
            spark, Path(tempfile.gettempdir()).resolve().as_uri()
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for output that should be retained."""
    return f"{shared_folder(spark)}/ridgepole/{label}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared path, deleted when its ``scratch_scope`` or the application ends."""
    path = _application_path(spark, label)
    if (scope := _scoped_paths.get()) is not None:
        scope.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable]:
    """Delete the temporary files created inside the block on exit.

    Yields ``run(function, *args)``, which calls a function in the enclosing context so that the
    files it creates outlive the block.
    """
    outer_context, temp_paths = copy_context(), []
    token = _scoped_paths.set(temp_paths)
    try:
        yield outer_context.run
    finally:
        _scoped_paths.reset(token)
        for path in temp_paths:
            files.remove(spark, path)


def _application_path(spark: SparkSession, label: str) -> str:
    parent = f"{shared_folder(spark)}/ridgepole"
    with _config_lock:
        if parent not in _temporary_folders:
            _temporary_folders[parent] = files.create_temporary_folder(spark, parent)
    return f"{_temporary_folders[parent]}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss.

    This truncates lineage, supports column pruning and gives the optimizer an accurate size.
    """
    spark = rows.sparkSession
    path = temporary_path(spark, "rows")
    with session_defaults(spark, WIDE_ROW_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be high after filters and joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_shuffle_partitions(scan_df: DataFrame) -> int:
    """Return a multiple of the core count that bounds a stored table's shuffle partition size."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(estimated_bytes(scan_df) / cores / _STORED_BYTES_PER_TASK), 1
    )


def spread(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive row-wise work if the scan would leave most cores idle.

    This applies to small tables and non-splittable files. Any other input is returned unchanged,
    without a shuffle.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = estimated_bytes(scan_df) / cores
    if bytes_per_core > _LARGE_BYTES_PER_CORE:
        return scan_df
    if bytes_per_core > _SMALL_BYTES_PER_CORE:
        non_empty_partitions = (
            scan_df.selectExpr("spark_partition_id()").distinct().count()
        )
        if non_empty_partitions > cores / 2:
            return scan_df
    return scan_df.repartition(estimate_shuffle_partitions(scan_df), *keys)


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition shuffle output across all cores if it is small enough for AQE to coalesce."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(rows) / cores <= _SMALL_BYTES_PER_CORE
    return rows.repartition(cores, *keys) if is_small else rows


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising rather than truncating if they exceed ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return collected


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation of known size that can be scanned without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], width: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def tree_reduce(partials_rdd: RDD, merge: Callable[[Any, Any], Any]) -> Any | None:
    """Tree-aggregate partial results so that no process holds more than a few dozen of them."""

    def merge_nullable(left: Any, right: Any) -> Any:
        return left if right is None else right if left is None else merge(left, right)

    depth = math.ceil(math.log(partials_rdd.getNumPartitions() + 2, MERGE_FAN_IN))
    return partials_rdd.treeAggregate(None, merge_nullable, merge_nullable, depth)


@cache
def freeze_worker_modules() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    Workers run GC after every task, and scanning their modules takes longer than a short task.
    """
    gc.freeze()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in set(package_dir.rglob("*.py")) - set(
                package_dir.rglob("*_sql.py")
            ):
                zip_file.write(module, module.relative_to(package_dir.parent))
        path = _application_path(spark, "package") + ".zip"
        files.write_bytes(spark, path, archive.getvalue())
        sc.addPyFile(files.glob_paths(spark, path)[0])
        _shipped_contexts.add(sc)
