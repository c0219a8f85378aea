"""Small-file utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the base names matching a glob in descending order, fetched lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files under a path by name, size and mtime, without reading them."""
    if not exists(spark, path):
        return ""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    hash_sql = "bit_xor(xxhash64(path, length, modificationTime))"
    return "{} files, {}".format(*files_df.selectExpr("count(*)", hash_sql).first())


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove(spark: SparkSession, path: str) -> None:
    """Delete a path recursively. Use only on uniquely named paths this application created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def require_replaceable(
    spark: SparkSession, path: str, partition: str | None = None
) -> None:
    """Raise unless the path is safe to overwrite: missing, empty or just a Spark table."""
    # Match non-hidden names that do not start with "part-", to avoid listing the part files.
    other_paths = glob_paths(spark, f"{path}/{{[^_.p],p[^a],pa[^r],par[^t],part[^-]}}*")
    partition_dirs = partition and glob_paths(spark, f"{path}/{partition}=*") or []
    if is_file(spark, path) or set(other_paths) - set(partition_dirs):
        raise FileExistsError(
            f"Will not replace {path}: it is not just an earlier table"
        )
    for folder in partition_dirs:
        require_replaceable(spark, folder)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file, creating parent folders as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document as indented JSON."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    return json.loads(read_bytes(spark, path))
