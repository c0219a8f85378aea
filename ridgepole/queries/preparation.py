"""Queries for data cleaning, feature engineering, train/test splits and validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import literal, project
from ridgepole.housing.columns import IDS, KEY, LABEL, DEFAULT_CATALOG
from ridgepole.housing.examples import split_sales
from ridgepole.housing.rules import CLEANING_RULES, build_feature_rules
from ridgepole.operators import validation
from ridgepole.operators.cleaning import Imputer, impute_approximately
from ridgepole.operators.encoding import Encoder, vocabulary
from ridgepole.plans.preparation import (
    read_encoder,
    read_imputer,
    run_cleaning,
    run_filling,
    run_scaling,
)
from ridgepole.queries.common import (
    load_listings,
    load_sales,
    collapse_non_rule_columns,
    store_features,
)
from ridgepole.runtime import run_concurrently, materialize, scratch_path
from ridgepole.sources.tables import (
    load_catalog,
    load_table,
    read_table,
    table_path,
    write_table,
)

MEDIAN_RANK_ERROR = 0.005


def clean_house_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and concatenate columns with no dedicated rule into one string."""
    sales_path = table_path(data_dir, "house_sales")
    return collapse_non_rule_columns(
        run_cleaning(spark, sales_path, scratch_path(spark, "cleaned"))
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning and feature jobs, listing the active one-hot indicators by name."""
    output_dir = store_features(spark, data_dir)
    features_df = read_table(spark, f"{output_dir}/features")
    encoder = read_encoder(spark, output_dir)
    return project(
        features_df,
        KEY,
        *encoder.numbers,
        indicators=encoder.indicator_names_sql(),
        sale_price=LABEL,
    )


def fit_imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the median and mode imputation values and save them for later batches."""
    fill_values_df = Imputer.fit(load_sales(spark, data_dir), CLEANING_RULES).values
    saved_df = write_table(fill_values_df, scratch_path(spark, "fill-values"))
    return saved_df.withColumnRenamed("group_value", "neighborhood")


def impute_listings_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the listings with values fitted on the sales and return one row per imputed cell."""
    output_dir = scratch_path(spark, "filled-listings")
    fill_values_path = f"{output_dir}/fill_values"
    write_table(
        Imputer.fit(load_sales(spark, data_dir), CLEANING_RULES).values,
        fill_values_path,
    )
    run_filling(
        spark,
        table_path(data_dir, "listings"),
        fill_values_path,
        f"{output_dir}/listings",
    )
    imputer = read_imputer(spark, fill_values_path)
    imputed_cells_df = imputer.filled_cells(
        load_listings(spark, data_dir), "submission_id"
    )
    return imputed_cells_df.distinct()


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute lot frontage with approximate medians, each computed in a single cheap pass."""
    sales_df = load_sales(spark, data_dir).select(KEY, "neighborhood", "lot_frontage")
    imputed_df = impute_approximately(
        sales_df, "lot_frontage", "neighborhood", MEDIAN_RANK_ERROR
    )
    return imputed_df.select(KEY, "neighborhood", "fill_rule", "lot_frontage")


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the vocabulary that maps categorical levels to one-hot indicators."""
    vocabulary_df = vocabulary(
        load_sales(spark, data_dir), build_feature_rules(DEFAULT_CATALOG.grades)
    )
    return write_table(vocabulary_df, scratch_path(spark, "vocabulary"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the priced sales 80/20 into train and test, assigning each training row a fold."""
    return split_sales(load_sales(spark, data_dir)).select(KEY, "split_name", "fold")


def standardize_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric predictors using the training mean and standard deviation."""
    sales_path, catalog_path = (
        table_path(data_dir, name) for name in ("house_sales", "column_catalog")
    )
    return run_scaling(spark, sales_path, scratch_path(spark, "scales"), catalog_path)


def validate_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality check results for the cleaned sales and the feature table."""
    sales_df = load_sales(spark, data_dir)
    fill_values_df, encoder, row_count = run_concurrently(
        spark,
        [
            lambda: materialize(Imputer.fit(sales_df, CLEANING_RULES).values),
            lambda: Encoder.fit(
                sales_df, build_feature_rules(load_catalog(spark, data_dir).grades)
            ),
            sales_df.count,
        ],
    )
    cleaned_df = Imputer(CLEANING_RULES, fill_values_df).clean(sales_df.drop(*IDS))
    stages = {
        "cleaned": (cleaned_df, ["no_nulls"]),
        "featured": (encoder.feature_table(cleaned_df, LABEL), validation.CHECKS),
    }

    def validate_stage(stage: str) -> DataFrame:
        results_df = validation.check_table(*stages[stage], LABEL, row_count)
        return results_df.selectExpr(f"{literal(stage)} AS stage", "*")

    cleaned_checks_df, feature_checks_df = run_concurrently(
        spark, [partial(validate_stage, stage) for stage in stages]
    )
    return cleaned_checks_df.union(feature_checks_df)


def unranked_grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each grade in the sales and listings that has no ordinal mapping."""
    rules = build_feature_rules(load_catalog(spark, data_dir).grades)
    sales_report_df, listings_report_df = (
        validation.unranked_grades(
            load_table(spark, data_dir, name), rules, KEY
        ).selectExpr(f"{literal(name)} AS source_table", "*")
        for name in ("house_sales", "listings")
    )
    return sales_report_df.union(listings_report_df)
