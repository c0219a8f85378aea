"""The exploratory profiling job for raw sales and its component reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import aggregate, is_in
from ridgepole.functions.statistics import TARGET_SCALES, to_target
from ridgepole.housing.columns import KEY, LABEL
from ridgepole.operators import distributions, profiling
from ridgepole.operators.correlation import CorrelationMatrix
from ridgepole.operators.schema import column_kinds
from ridgepole.runtime import run_concurrently, materialize
from ridgepole.sources.csv_files import read_inferred_csv
from ridgepole.sources.tables import (
    is_csv,
    read_houses,
    read_table,
    write_table,
    write_tables,
)

BINS = 40

# The price and the main size, quality and age columns, used to spot highly correlated pairs.
MAIN_COLUMNS = (
    LABEL,
    "overall_qual",
    "gr_liv_area",
    "first_flr_sf",
    "total_bsmt_sf",
    "garage_cars",
    "garage_area",
    "totrms_abvgrd",
    "year_built",
    "full_bath",
)

# The two main derived features, approximated from the raw data before cleaning.
DERIVED_FEATURES = {
    "total_sf": "coalesce(total_bsmt_sf, 0) + first_flr_sf + second_flr_sf",
    "house_age": "yr_sold - year_built",
}
DERIVED_SOURCE_COLUMNS = ("gr_liv_area", "year_built")


def run_exploration(
    spark: SparkSession,
    input_path: str,
    report_folder: str,
    catalog_path: str | None = None,
) -> DataFrame:
    """Write the exploratory report tables for raw sales and return the ``columns`` profile.

    Correlations are computed in one pass, and price statistics share one pre-aggregated table.
    """
    sales_df = read_houses(spark, input_path, catalog_path)

    def write_column_reports() -> DataFrame:
        numeric_cols, _ = column_kinds(sales_df)
        correlations = CorrelationMatrix.measure(
            sales_df, *numeric_cols, **DERIVED_FEATURES
        )
        profile_df = profiling.profile_columns(sales_df, correlations, LABEL).coalesce(
            1
        )
        return write_tables(
            spark,
            report_folder,
            columns=lambda: profile_df,
            null_profile=lambda: profiling.top_null_columns(profile_df),
            price_correlations=lambda: correlations.strongest(numeric_cols, LABEL),
            correlation_matrix=lambda: correlations.matrix(MAIN_COLUMNS).coalesce(1),
            engineered_correlations=lambda: engineered_correlations(
                correlations
            ).coalesce(1),
        )["columns"]

    def write_price_reports() -> None:
        counts_df = materialize(
            aggregate(sales_df, "overall_qual", "neighborhood", LABEL, n="count(*)")
        )
        boxplot_df = write_tables(
            spark,
            report_folder,
            describe_price=lambda: price_summary_stats(counts_df, "n"),
            price_histograms=lambda: price_histograms(counts_df, "n"),
            price_box_by_quality=lambda: quality_boxplot_stats(counts_df, "n"),
            neighborhood_price_ranking=lambda: neighborhood_ranking(counts_df, "n"),
        )["price_box_by_quality"]
        write_table(
            quality_outliers(sales_df, boxplot_df), f"{report_folder}/price_outliers"
        )

    def write_row_reports() -> None:
        write_table(profiling.preview(sales_df, KEY), f"{report_folder}/preview")
        write_table(price_densities(sales_df), f"{report_folder}/feature_price_density")

    return run_concurrently(
        spark, [write_column_reports, write_price_reports, write_row_reports]
    )[0]


def run_profile(
    spark: SparkSession, input_path: str, output_path: str, label: str | None = None
) -> DataFrame:
    """Profile the columns of any Parquet or CSV table, inferring the schema for CSV."""
    df = (read_inferred_csv if is_csv(spark, input_path) else read_table)(
        spark, input_path
    )
    correlations = CorrelationMatrix.measure(df, *column_kinds(df)[0])
    return write_table(
        profiling.profile_columns(df, correlations, label).coalesce(1), output_path
    )


def price_summary_stats(sales_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute summary statistics of price and log price; the skewness motivates a log target."""
    return distributions.describe(sales_df.filter(f"{LABEL} > 0"), LABEL, weight)


def price_histograms(sales_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute histograms of price and log price."""
    scales = {
        scale: to_target(LABEL, transform) for scale, transform in TARGET_SCALES.items()
    }
    histograms_df = distributions.histograms(
        sales_df.filter(f"{LABEL} > 0"), scales, BINS, weight
    )
    return histograms_df.withColumnsRenamed(
        {"series": "target_scale", "n": "sale_count"}
    )


def engineered_correlations(correlations: CorrelationMatrix) -> DataFrame:
    """Return price correlations of the derived size and age features and their raw counterparts."""
    return correlations.with_label(
        [*DERIVED_FEATURES, *DERIVED_SOURCE_COLUMNS], LABEL
    ).selectExpr(
        "feature",
        f"{is_in('feature', DERIVED_FEATURES)} AS engineered",
        "pair_rows",
        "price_corr",
    )


def quality_boxplot_stats(sales_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute box plot statistics of price by overall quality."""
    return distributions.box_figures(sales_df, "overall_qual", LABEL, weight)


def quality_outliers(sales_df: DataFrame, boxplot_df: DataFrame) -> DataFrame:
    """Return the sales outside the whiskers of persisted ``quality_boxplot_stats`` output."""
    prices_df = sales_df.select(KEY, "overall_qual", LABEL)
    return distributions.box_outliers(prices_df, boxplot_df, "overall_qual", LABEL)


def neighborhood_ranking(sales_df: DataFrame, weight: str = "1") -> DataFrame:
    """Rank neighborhoods by median price, ascending."""
    return distributions.rank_group_medians(sales_df, "neighborhood", LABEL, weight)


def price_densities(sales_df: DataFrame) -> DataFrame:
    """Compute 2D density grids of living area, total area and age against price."""
    features = {"gr_liv_area": "gr_liv_area"} | DERIVED_FEATURES
    return distributions.density_grids(sales_df, features, LABEL, BINS)
