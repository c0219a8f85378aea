"""CSV I/O: lossless round trips, lenient parsing of raw files and line-numbered uploads."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ridgepole.functions.csv_text import (
    infer_field_type_index,
    is_missing,
    parse_whole_number,
)
from ridgepole.functions.sql import aggregate, over, project, quote
from ridgepole.housing.columns import NUMERIC_COLUMNS, DEFAULT_CATALOG, ColumnCatalog
from ridgepole.operators.joins import join_lookup
from ridgepole.operators.schema import melt
from ridgepole.runtime import WIDE_ROW_SETTINGS, materialize, session_defaults
from ridgepole.sources import files

# RFC 4180 quoting (backslashes are literal), with leading and trailing whitespace preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the file size to limit the input per read task.
_ROWS_PER_FILE = 500_000
_FIELDS_PER_FILE = 5_000_000
# The Spark type for each of csv_text.FIELD_TYPES.
_SPARK_TYPES = ("string", "bigint", "double", "string")


def write_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write CSV, overwriting previous output. Null is written as an empty field, '' as ``""``."""
    files.require_replaceable(rows.sparkSession, path)
    writer = rows.withColumnsRenamed(dict(headers or {})).write.mode("overwrite")
    rows_per_file = min(_ROWS_PER_FILE, math.ceil(_FIELDS_PER_FILE / len(rows.columns)))
    with session_defaults(rows.sparkSession, WIDE_ROW_SETTINGS):
        writer.options(**_DIALECT, lineSep="\n", maxRecordsPerFile=rows_per_file).csv(
            str(path)
        )


def read_literal_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``write_csv`` output without parsing any string as null. Fail on a header mismatch."""
    csv_fields = [
        StructField((headers or {}).get(f.name, f.name), f.dataType) for f in schema
    ]
    # Spark always parses nullValue (the empty string by default) as null. Use a random sentinel
    # that appears in no file, so that only unquoted empty fields are null.
    reader = spark.read.schema(StructType(csv_fields)).options(
        **_DIALECT,
        lineSep="\n",
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(str(path)).toDF(*schema.names)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, inferring the narrowest type that fits each column's non-null values."""
    raw_df = _read_texts(spark, path)
    values_df = melt(raw_df, map(quote, raw_df.columns)).filter("value IS NOT NULL")
    type_sql = f"greatest({infer_field_type_index('value')}, if(try_cast(value AS bigint) IS NULL, 2, 1))"
    type_indices = dict(
        aggregate(values_df, "position", type_no=f"max({type_sql})").collect()
    )
    casts = {
        name: f"cast({quote(name)} AS {_SPARK_TYPES[type_indices.get(position, 0)]})"
        for position, name in enumerate(raw_df.columns)
    }
    return project(raw_df, **casts)


def read_house_csv(
    spark: SparkSession, path: str, catalog: ColumnCatalog = DEFAULT_CATALOG
) -> DataFrame:
    """Read raw house records from CSV. Fail on inconsistent headers or malformed numbers."""
    raw_df = _read_texts(spark, path)
    columns = {}
    for name, header in catalog.headers.items():
        if header in raw_df.columns:
            column_sql = quote(header)
            number_sql = f"coalesce({parse_whole_number(column_sql)}, cast({column_sql} AS bigint))"
            columns[name] = number_sql if name in NUMERIC_COLUMNS else column_sql
    return project(raw_df, **columns)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a file, or of all files under a folder, numbered from 1 per file.

    ``file_id`` is a hash of the file path and ``file_name`` is the path relative to the folder.
    Large files are read as parallel blocks, and only the per-block line counts are combined to
    compute line numbers.
    """
    matched_paths = files.glob_paths(spark, folder)
    if not matched_paths:
        raise FileNotFoundError(f"No files at {folder}")
    lines_df = materialize(
        project(
            spark.read.text(str(folder), recursiveFileLookup=True),
            file_id="xxhash64(_metadata.file_path)",
            block="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            file_name=_relative_path_sql(matched_paths[0]),
            received_at="convert_timezone('UTC', _metadata.file_modification_time)",
            line_text="value",
        )
    )
    blocks_df = aggregate(
        lines_df, "file_id", "block", last="max(serial)", lines="count(*)"
    )
    cumsum_sql = f"sum(lines) {over(['file_id'], 'block', running=True)}"
    offsets_df = materialize(
        project(blocks_df, "file_id", "block", shift=f"{cumsum_sql} - last")
    )
    return join_lookup(lines_df, offsets_df, ["file_id", "block"]).selectExpr(
        "file_id", "serial + shift AS line_no", "file_name", "received_at", "line_text"
    )


def _relative_path_sql(root: str) -> str:
    """Build a SQL expression for a file's path relative to the fully qualified ``root``."""
    depth = sum(map(bool, root.split("/")))
    segments = "array_remove(split(_metadata.file_path, '/'), '')"
    folders = (
        f"slice({segments}, {depth + 1}, greatest(size({segments}) - {depth + 1}, 0))"
    )
    decoded = f"transform({folders}, name -> url_decode(replace(name, '+', '%2B')))"
    return f"concat_ws('/', {decoded}, _metadata.file_name)"


def _read_texts(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table at {path}")
    # multiLine makes files non-splittable, so enable it only if a quoted value spans lines.
    quote_count = """length(value) - length(replace(value, '"'))"""
    is_multiline = (
        not spark.read.text(str(path)).filter(f"({quote_count}) % 2 = 1").isEmpty()
    )
    reader = spark.read.options(**_DIALECT, multiLine=is_multiline, enforceSchema=False)
    raw_df = reader.csv(str(path))
    return project(
        raw_df,
        **{c: f"if({is_missing(quote(c))}, NULL, {quote(c)})" for c in raw_df.columns},
    )
