"""Column-level data profiling. Each profile covers all of its columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridgepole.functions.sql import (
    aggregate,
    array,
    literal,
    over,
    project,
    quote,
    struct,
)
from ridgepole.functions.statistics import rounded_percent
from ridgepole.operators.correlation import CorrelationMatrix
from ridgepole.operators.ranking import exact_quantiles, top_ranked
from ridgepole.operators.schema import column_kinds, melt
from ridgepole.runtime import small_table, spread


def preview(df: DataFrame, key: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows ordered by ``key``."""
    return df.orderBy(quote(key)).limit(limit)


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, row count and null count."""
    null_counts_sql = array(
        f"count(*) - count({quote(column)})" for column in df.columns
    )
    counts_df = aggregate(df, row_count="count(*)", nulls=null_counts_sql)
    return project(
        counts_df.selectExpr(
            "row_count", "posexplode(nulls) AS (position, null_count)"
        ),
        house_column=f"{literal(df.columns)}[position]",
        column_no="position + 1",
        row_count="row_count",
        null_count="null_count",
    )


def top_null_columns(counts_df: DataFrame, limit: int = 12) -> DataFrame:
    """Return the columns with the most nulls, and the number of columns containing nulls.

    ``counts_df`` is the output of ``null_counts`` or ``profile_columns``.
    """
    null_columns_df = project(
        counts_df.filter("null_count > 0"),
        "*",
        null_pct=rounded_percent("null_count", "row_count", 1),
        columns_with_nulls=f"int(count(*) {over([])})",
    )
    ranked_df = top_ranked(
        null_columns_df, {"null_count": False, "column_no": True}, limit, "null_rank"
    )
    return ranked_df.select(
        "house_column", "null_rank", "null_count", "null_pct", "columns_with_nulls"
    )


def profile_columns(
    df: DataFrame, correlations: CorrelationMatrix, label: str | None
) -> DataFrame:
    """Profile each column's kind and null count, plus range, mean and label correlation if numeric.

    ``correlations`` must cover all numeric columns, because its counts and means are reused.
    """
    numeric_cols, text_cols = column_kinds(df)
    min_max_exprs = (
        array(f"double({agg}({quote(c)}))" for c in numeric_cols)
        for agg in ("min", "max")
    )
    non_null_counts = array(f"count({quote(column)})" for column in text_cols)
    row_count, non_null_counts, mins, maxes = df.selectExpr(
        "count(*)", non_null_counts, *min_max_exprs
    ).first()

    stats = {
        c: ("text", count, None, None, None, None)
        for c, count in zip(text_cols, non_null_counts)
    }
    for column, min_value, max_value in zip(numeric_cols, mins, maxes):
        diagonal_index = (correlations.names.index(column),) * 2
        count = int(correlations.moments.count[diagonal_index])
        mean = correlations.moments.mean[diagonal_index] if count else None
        correlation = (
            None if label in (None, column) else correlations.pair(column, label)[1]
        )
        stats[column] = "numeric", count, min_value, max_value, mean, correlation
    return small_table(
        df.sparkSession,
        (
            (
                column,
                df.columns.index(column) + 1,
                kind,
                row_count,
                row_count - count,
                *metrics,
            )
            for column, (kind, count, *metrics) in stats.items()
        ),
        "house_column string, column_no int, column_kind string, row_count bigint, "
        "null_count bigint, min_value double, max_value double, mean_value double, "
        "price_corr double",
    )


def dominant_values(
    df: DataFrame, columns: Sequence[str], threshold_pct: int = 95
) -> DataFrame:
    """Return each column's mode (null included) and whether its share reaches ``threshold_pct``."""
    melted_df = melt(spread(df), (f"string({quote(column)})" for column in columns))
    summary_df = aggregate(
        aggregate(melted_df, "position", "value", n="count(*)"),
        "position",
        top=f"min({struct(rarity='-n', value='value')})",
        total="sum(n)",
        distinct_values="count(value)",
    )
    return project(
        summary_df,
        house_column=f"{literal(columns)}[position]",
        top_value="top.value",
        top_count="-top.rarity",
        top_share="-top.rarity / total",
        distinct_values="distinct_values",
        low_variance=f"-top.rarity * 100 >= total * {threshold_pct}",
    )


def profile_category_levels(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return the row share and median label per level of categorical columns, including null."""
    median_level = {"median_price": 0.5}
    overall = exact_quantiles(df, [], label, median_level).first()
    melted_df = melt(spread(df), map(quote, columns), label)
    return project(
        exact_quantiles(
            melted_df, ["position", "value"], label, median_level, rescan=True
        ),
        house_column=f"{literal(columns)}[position]",
        level_text="value",
        sale_count="value_count",
        sale_share=f"try_divide(value_count, {overall.value_count})",
        median_price="median_price",
        price_ratio=f"try_divide(median_price, {literal(overall.median_price)})",
    )
