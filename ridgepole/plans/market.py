"""The job that computes a house price index, controlling for changes in the mix of houses sold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ridgepole.functions.sql import project
from ridgepole.functions.statistics import to_target
from ridgepole.housing.columns import LABEL, ColumnCatalog
from ridgepole.housing.examples import fit_encoder
from ridgepole.models.linear import FoldMoments, fit_group_intercepts
from ridgepole.operators.ranking import exact_quantiles
from ridgepole.runtime import (
    collect_at_most,
    run_concurrently,
    scratch_scope,
    small_table,
    spread,
)
from ridgepole.sources.tables import read_catalog, read_houses, write_table

YEAR = "yr_sold"
# Limits memory use: each task holds a features-by-features matrix per year.
MAX_YEARS = 300

_INDEX = f"{YEAR} bigint, sale_count bigint, median_price double, price_index double, change_pct double"


def run_price_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    catalog_path: str | None = None,
) -> DataFrame:
    """Write a yearly hedonic price index alongside the unadjusted median sale price."""
    sales_df = read_houses(spark, input_path, catalog_path)
    with scratch_scope(spark):
        index_df = price_index(sales_df, read_catalog(spark, catalog_path))
    return write_table(index_df.coalesce(1), output_path)


def price_index(sales_df: DataFrame, catalog: ColumnCatalog) -> DataFrame:
    """Compute a hedonic price index from all sales with a positive price and a non-null year.

    Log price is regressed on the features, with one intercept per year and shared coefficients.
    ``price_index`` is relative to the earliest year (base 100), and ``change_pct`` to the previous
    year with sales. The fit uses moments computed in a single pass.
    """
    spark = sales_df.sparkSession
    valid_df = sales_df.filter(f"{LABEL} > 0 AND {YEAR} IS NOT NULL")
    medians_df = exact_quantiles(valid_df, [YEAR], LABEL, {"median_price": 0.5})
    encoder, yearly_stats = run_concurrently(
        spark,
        [
            lambda: fit_encoder(sales_df, catalog),
            lambda: sorted(collect_at_most(medians_df, MAX_YEARS, "sale years")),
        ],
    )
    if not yearly_stats:
        return small_table(spark, [], _INDEX)

    encoded_df = encoder.encode(spread(valid_df), YEAR, LABEL)
    training_df = project(
        encoded_df, "inputs", fold=YEAR, log=to_target(LABEL, "log1p")
    )
    moments = FoldMoments.measure(training_df, encoder.layout, ["log"])
    intercepts = fit_group_intercepts(
        [moments.regression("log", [row[YEAR]]) for row in yearly_stats]
    )
    metrics = zip(
        100 * np.exp(intercepts - intercepts[0]),
        [None, *100 * np.expm1(np.diff(intercepts))],
    )
    return small_table(
        spark, ((*row, *values) for row, values in zip(yearly_stats, metrics)), _INDEX
    )
