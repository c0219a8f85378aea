"""Shared input loading and output formatting helpers for queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import concat_with_nulls, project, quote
from ridgepole.housing.columns import HOUSE_COLUMNS
from ridgepole.housing.examples import Examples
from ridgepole.housing.rules import CLEANING_RULES
from ridgepole.plans.preparation import run_cleaning, run_features
from ridgepole.runtime import scratch_path
from ridgepole.sources.tables import load_catalog, load_table, table_path

# The house columns that remain separate columns in wide results.
HEADLINE_COLUMNS = (
    "order_id",
    "pid",
    "ms_subclass",
    "ms_zoning",
    "lot_frontage",
    "lot_area",
    "neighborhood",
    "overall_qual",
    "year_built",
    "exterior_1st",
    "mas_vnr_type",
    "total_bsmt_sf",
    "gr_liv_area",
    "kitchen_qual",
    "misc_feature",
    "mo_sold",
    "yr_sold",
    "sale_type",
    "sale_condition",
    "sale_price",
)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales."""
    return load_table(spark, data_dir, "house_sales")


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listings, including redelivered duplicates."""
    return load_table(spark, data_dir, "listings")


def load_examples(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> Examples:
    """Load the labeled sales as training and test examples."""
    return Examples.from_sales(
        load_sales(spark, data_dir), load_catalog(spark, data_dir), *passthrough_cols
    )


def store_features(spark: SparkSession, data_dir: str) -> str:
    """Run the cleaning and feature jobs on the sales, and return the feature output path."""
    cleaned_path = scratch_path(spark, "cleaned")
    features_path = scratch_path(spark, "features")
    run_cleaning(spark, table_path(data_dir, "house_sales"), cleaned_path)
    run_features(
        spark, cleaned_path, features_path, table_path(data_dir, "column_catalog")
    )
    return features_path


def collapse_other_columns(
    df: DataFrame, selected_cols: Sequence[str], hidden: Iterable[str] = ()
) -> DataFrame:
    """Select ``selected_cols`` and concatenate the other house columns into ``other_values``.

    Columns in ``hidden`` are excluded from the concatenation.
    """
    dtypes = dict(df.dtypes)
    excluded_cols = {*selected_cols, *hidden}
    other_exprs = (
        (
            _format_one_decimal(quote(column))
            if dtypes[column] == "double"
            else quote(column)
        )
        for column in HOUSE_COLUMNS
        if column in dtypes and column not in excluded_cols
    )
    return project(df, *selected_cols, other_values=concat_with_nulls(other_exprs))


def collapse_non_rule_columns(cleaned_df: DataFrame) -> DataFrame:
    """Apply ``collapse_other_columns``, keeping the columns referenced by a cleaning rule."""
    rules = CLEANING_RULES
    rule_cols = {*rules.protected, *rules.absent, *rules.modes, *rules.codes}
    rule_cols |= {*rules.group_medians, *rules.group_medians.values()}
    return collapse_other_columns(
        cleaned_df, [column for column in HOUSE_COLUMNS if column in rule_cols]
    )


def _format_one_decimal(expr: str) -> str:
    """Build SQL that converts a double to a decimal with one fractional digit.

    A direct cast keeps only the leading digits. At magnitudes of 2 ** 53 and above, half the value
    is an integer, so it is cast through bigint and doubled to preserve precision.
    """
    exact_sql = f"cast(bigint({expr} / 2) AS decimal(20, 1)) * 2"
    return f"if(abs({expr}) < {2**53}, cast({expr} AS decimal(20, 1)), {exact_sql})"
