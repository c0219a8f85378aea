"""Parquet table readers and writers, with explicit schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import quote, with_columns
from ridgepole.housing.columns import (
    HOUSE_SCHEMA,
    HOUSE_TYPES,
    DEFAULT_CATALOG,
    ColumnCatalog,
)
from ridgepole.runtime import (
    WIDE_ROW_SETTINGS,
    collect_at_most,
    run_concurrently,
    session_defaults,
)
from ridgepole.sources import files
from ridgepole.sources.csv_files import read_house_csv

_SCORES = (
    "order_id bigint, pid bigint, scored_at timestamp_ntz, "
    "estimate double, bound_low double, bound_high double, actual_price bigint"
)

SCHEMAS = {
    "house_sales": HOUSE_SCHEMA,
    "probe_bases": HOUSE_SCHEMA,
    "listings": "submission_id bigint, batch_id bigint, submitted_at timestamp_ntz, "
    f"received_at timestamp_ntz, {HOUSE_SCHEMA}",
    "listing_files": "file_id bigint, line_no bigint, file_name string, "
    "received_at timestamp_ntz, line_text string",
    "scores_a": _SCORES,
    "scores_b": _SCORES,
    "probe_scores": "set_id bigint, model_name string, probe_no bigint, "
    "estimate bigint, bound_width bigint",
    "column_catalog": "house_column string, column_no int, csv_header string, grades array<string>",
    "scenario_overrides": "override_id bigint, scenario string, kind string, scenario_no int, "
    "arm int, house_column string, new_value string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir`` using its schema in ``SCHEMAS``."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file or folder, raising if the path does not exist."""
    df = read_optional(spark, path, schema)
    if df is None:
        raise FileNotFoundError(f"No table at {path}")
    return df


def read_optional(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame | None:
    """Read a Parquet file or folder, or return None if the path does not exist."""
    if not files.exists(spark, path):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(str(path))


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a folder of CSV files, optionally compressed."""
    name = str(path).rstrip("/").rpartition("/")[2]
    csv_names = files.iter_names_descending(spark, f"{path}/*.[cC][sS][vV]{{,.*}}")
    return "csv" in name.lower().split(".")[1:] or next(csv_names, None) is not None


def read_houses(
    spark: SparkSession, path: str, catalog_path: str | None = None
) -> DataFrame:
    """Read raw house records from Parquet, or from CSV using the catalog's headers.

    House columns are cast to their declared types, with NaN converted to null. Missing columns
    are not added, so their rules can be skipped. Extra Parquet columns are passed through.
    """
    if is_csv(spark, path):
        return read_house_csv(spark, path, read_catalog(spark, catalog_path))
    df = read_table(spark, path)
    casts = {}
    for name, dtype in df.dtypes:
        if HOUSE_TYPES.get(name, dtype) != dtype:
            value = (
                f"nanvl({quote(name)}, NULL)"
                if dtype in ("float", "double")
                else quote(name)
            )
            casts[name] = f"cast({value} AS {HOUSE_TYPES[name]})"
    return with_columns(df, **casts) if casts else df


def read_catalog(spark: SparkSession, path: str | None) -> ColumnCatalog:
    """Read the column catalog, or return the default catalog if no path is given."""
    if path is None:
        return DEFAULT_CATALOG
    catalog_df = read_table(spark, path, SCHEMAS["column_catalog"])
    columns = collect_at_most(
        catalog_df, len(HOUSE_TYPES), "rows in the column catalog"
    )
    columns.sort(key=lambda column: column.column_no)
    return ColumnCatalog(
        {column.house_column: column.csv_header for column in columns},
        {
            column.house_column: tuple(column.grades)
            for column in columns
            if column.grades
        },
    )


def load_catalog(spark: SparkSession, data_dir: str) -> ColumnCatalog:
    """Load the column catalog from ``data_dir``."""
    return read_catalog(spark, table_path(data_dir, "column_catalog"))


def write_table(rows: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Create or overwrite a Parquet table and return a DataFrame that reads it back."""
    files.require_replaceable(rows.sparkSession, path, partition)
    with session_defaults(rows.sparkSession, WIDE_ROW_SETTINGS):
        rows.write.parquet(str(path), "overwrite", partition)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def write_tables(
    spark: SparkSession, folder: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``<folder>/<name>``."""

    def write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write, name) for name in builders]),
        )
    )
