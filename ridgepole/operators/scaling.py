"""Column standardization using statistics fitted on a separate dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgepole.functions.sql import aggregate, literal, project, quote, with_columns
from ridgepole.operators.schema import melt
from ridgepole.runtime import collect_at_most, small_table


def fit_scales(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean and population standard deviation, ignoring nulls."""
    stats_df = aggregate(
        melt(df, (f"double({quote(column)})" for column in columns)),
        "position",
        mean="if(min(value) = max(value), min(value), avg(value))",
        deviation="if(min(value) = max(value), 0D, stddev_pop(value))",
    )
    names_df = small_table(
        df.sparkSession, enumerate(columns), "position int, predictor string"
    )
    return project(
        names_df.join(stats_df, "position", "left"), "predictor", "mean", "deviation"
    )


def standardize(df: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Center and scale the columns listed in ``scales_df``. Constant columns are only centered."""
    scaled_exprs = {
        name: f"(double({quote(name)}) - {literal(mean)}) / {literal(stddev or 1.0)}"
        for name, mean, stddev in collect_at_most(
            scales_df, len(df.columns), "scaled columns"
        )
    }
    return with_columns(df, **scaled_exprs)
