"""Profiling queries on the raw sales data that inform the cleaning and feature rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgepole.housing.columns import (
    HOUSE_COLUMNS,
    IDS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from ridgepole.operators import correlation, profiling
from ridgepole.operators.correlation import CorrelationMatrix
from ridgepole.operators.distributions import QUARTILES
from ridgepole.operators.ranking import approximate_quantiles
from ridgepole.plans import exploration
from ridgepole.plans.market import run_price_index
from ridgepole.queries.common import load_sales
from ridgepole.runtime import materialize, scratch_path
from ridgepole.sources.tables import table_path, write_table

QUARTILE_RANK_ERROR = 0.005


def explore_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return its profile of every column."""
    sales_path = table_path(data_dir, "house_sales")
    return exploration.run_exploration(
        spark, sales_path, scratch_path(spark, "exploration")
    )


def preview_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five sales with all columns."""
    return profiling.preview(load_sales(spark, data_dir), KEY)


def describe_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles of price and log price."""
    return exploration.price_summary_stats(load_sales(spark, data_dir))


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of price and log price."""
    return exploration.price_histograms(load_sales(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 columns with the highest null counts."""
    return profiling.top_null_columns(
        profiling.null_counts(load_sales(spark, data_dir))
    )


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 numeric columns with the highest signed correlation with price."""
    correlations = CorrelationMatrix.measure(
        load_sales(spark, data_dir), *NUMERIC_COLUMNS
    )
    return correlations.strongest(NUMERIC_COLUMNS, LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among price and the main size, quality and age columns."""
    columns = exploration.MAIN_COLUMNS
    return CorrelationMatrix.measure(load_sales(spark, data_dir), *columns).matrix(
        columns
    )


def engineered_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price correlations of total area and house age with those of the raw columns."""
    sales = load_sales(spark, data_dir)
    raw_columns = exploration.DERIVED_SOURCE_COLUMNS
    correlations = CorrelationMatrix.measure(
        sales, LABEL, *raw_columns, **exploration.DERIVED_FEATURES
    )
    return exploration.engineered_correlations(correlations)


def price_box_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write price box plot statistics and outliers by quality, and return the statistics."""
    sales = load_sales(spark, data_dir)
    output_dir = scratch_path(spark, "price-boxes")
    boxplot_stats = write_table(
        exploration.quality_boxplot_stats(sales), f"{output_dir}/boxes"
    )
    write_table(
        exploration.quality_outliers(sales, boxplot_stats), f"{output_dir}/outliers"
    )
    return boxplot_stats


def price_outlier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced outside the box plot whiskers for their quality rating."""
    sales = load_sales(spark, data_dir)
    return exploration.quality_outliers(
        sales, materialize(exploration.quality_boxplot_stats(sales))
    )


def neighborhood_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by exact median price, including the ratio to the lowest median."""
    return exploration.neighborhood_ranking(load_sales(spark, data_dir))


def price_index_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality-adjusted price index (first year = 100) and median price per sale year."""
    sales_path, catalog_path = (
        table_path(data_dir, name) for name in ("house_sales", "column_catalog")
    )
    return run_price_index(
        spark, sales_path, scratch_path(spark, "price-index"), catalog_path
    )


def approx_neighborhood_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per neighborhood using sketches, with at most 0.5% rank error."""
    sales = load_sales(spark, data_dir).filter("neighborhood IS NOT NULL")
    quartiles = approximate_quantiles(
        sales, ["neighborhood"], LABEL, QUARTILES, QUARTILE_RANK_ERROR
    )
    return quartiles.selectExpr(
        "neighborhood",
        "value_count AS sale_count",
        "min_value AS min_price",
        *QUARTILES,
        "max_value AS max_price",
    )


def feature_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of area and age vs. price, in place of scatter plots."""
    return exploration.price_densities(load_sales(spark, data_dir))


def screen_low_variance_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature column's mode, flagging columns where it covers at least 95% of rows."""
    feature_columns = [
        column for column in HOUSE_COLUMNS if column not in (*IDS, LABEL)
    ]
    return profiling.dominant_values(load_sales(spark, data_dir), feature_columns)


def find_redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of feature columns that are highly correlated or mostly equal."""
    return correlation.find_redundant_pairs(
        load_sales(spark, data_dir), ignore=(*IDS, LABEL)
    )


def level_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median price at each level of every categorical column to the overall median."""
    priced_sales = load_sales(spark, data_dir).filter(f"{LABEL} > 0")
    return profiling.profile_category_levels(priced_sales, TEXT_COLUMNS, LABEL)
