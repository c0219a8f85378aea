"""Versioned tables stored as immutable, sequentially numbered Parquet folders.

A version is committed once its marker file exists, so a partial write leaves the table unchanged.
The previous snapshot is retained for in-flight readers. Older versions are deleted when a snapshot
is committed, but only if this application wrote them. Versions left by earlier applications are
never deleted here, but ``expired_versions`` lists them. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgepole.functions.sql import project
from ridgepole.operators.joins import fits_broadcast, join_null_safe
from ridgepole.operators.ranking import latest_per_key
from ridgepole.runtime import WIDE_ROW_SETTINGS, session_defaults
from ridgepole.sources import files

CHANGES_PER_SNAPSHOT = 32

_VERSIONS = "[0-9]*-{snapshot,changes}"
_MARKER = "_COMMITTED"
_own_versions: WeakKeyDictionary = WeakKeyDictionary()


def live_versions(spark: SparkSession, table: str) -> list[str]:
    """Return the paths of the latest committed snapshot and the changes committed after it."""
    paths = []
    for name in files.iter_names_descending(spark, f"{table}/{_VERSIONS}"):
        if files.exists(spark, f"{table}/{name}/{_MARKER}"):
            paths.append(f"{table}/{name}")
            if name.endswith("-snapshot"):
                break
    return paths[::-1]


def expired_versions(spark: SparkSession, table: str) -> list[str]:
    """Return the versions older than the second-latest snapshot, which readers no longer need."""
    snapshot_markers = files.glob_paths(spark, f"{table}/[0-9]*-snapshot/{_MARKER}")
    oldest_retained = (
        snapshot_markers[-2].split("/")[-2] if len(snapshot_markers) > 1 else ""
    )
    names = files.iter_names_descending(spark, f"{table}/{_VERSIONS}")
    return sorted(f"{table}/{name}" for name in names if name < oldest_retained)


@contextmanager
def new_version(
    spark: SparkSession, table: str, kind: str = "snapshot"
) -> Iterator[str]:
    """Yield the path of a new "snapshot" or "changes" version and commit it on success."""
    latest_name = next(files.iter_names_descending(spark, f"{table}/{_VERSIONS}"), "0")
    folder = f"{table}/{int(latest_name.partition('-')[0]) + 1:010d}-{kind}"
    owned_paths = _own_versions.setdefault(spark.sparkContext, set())
    owned_paths.add(folder)
    yield folder
    files.write_bytes(spark, f"{folder}/{_MARKER}", b"")
    if kind == "snapshot":
        for expired_path in owned_paths.intersection(expired_versions(spark, table)):
            files.remove(spark, expired_path)
            owned_paths.discard(expired_path)


def commit_snapshot(rows: DataFrame, table: str) -> None:
    """Replace the table's contents with a new snapshot. ``rows`` must be unique by key."""
    _commit(rows, table, "snapshot")


def upsert(
    rows: DataFrame, table: str, keys: Sequence[str], version: Sequence[str]
) -> None:
    """Upsert rows, replacing existing ones with the same ``keys`` and a lower ``version``.

    Only the new rows are written, until enough changes accumulate to trigger compaction into a
    snapshot. The operation is idempotent.
    """
    spark = rows.sparkSession
    _commit(rows, table, "changes")
    if len(live_versions(spark, table)) > CHANGES_PER_SNAPSHOT:
        commit_snapshot(read_upserted(spark, table, keys, version), table)


def read_upserted(
    spark: SparkSession, table: str, keys: Sequence[str], version: Sequence[str]
) -> DataFrame | None:
    """Return the latest row for each key, or None if nothing has been committed.

    If the changed keys are small enough to broadcast, unchanged snapshot rows are not shuffled.
    """
    paths = live_versions(spark, table)
    if not paths:
        return None
    base_df = spark.read.parquet(paths[0])
    reader = spark.read.schema(base_df.schema)
    if paths[0].endswith("-snapshot"):
        if len(paths) == 1:
            return base_df
        changes_df = reader.parquet(*paths[1:])
        if fits_broadcast(changed_keys_df := project(changes_df, *keys)):
            unchanged_df = join_null_safe(
                base_df, F.broadcast(changed_keys_df), keys, "left_anti"
            )
            matched_df = join_null_safe(
                base_df, F.broadcast(changed_keys_df), keys, "left_semi"
            )
            return unchanged_df.union(
                latest_per_key(matched_df.union(changes_df), keys, version)
            )
    return latest_per_key(reader.parquet(*paths), keys, version)


def _commit(rows: DataFrame, table: str, kind: str) -> None:
    spark = rows.sparkSession
    with new_version(spark, table, kind) as folder, session_defaults(
        spark, WIDE_ROW_SETTINGS
    ):
        rows.write.parquet(folder)
