"""Exact ranks and quantiles for groups of any size.

A window or ``percentile`` over a group shuffles the whole group to one task. To avoid that, rows
are first counted per distinct value, and the values are bucketed into narrow bands. Only the band
totals go to a single task per group; values are sorted within each band, in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgepole.functions.sql import aggregate, literal, over, project, quote
from ridgepole.functions.statistics import to_target
from ridgepole.operators.joins import fits_broadcast, join_null_safe
from ridgepole.runtime import materialize

# A band's width is 0.4% of its value, so fewer than 23,000 bands cover all 64-bit integers.
_BANDS_PER_LOG_UNIT = 256


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Compute cumulative weights along ``order_by``, whose first column must be a non-null number.

    Returns one row per distinct ``keys`` and ``order_by``. Each weight ``w`` produces ``w`` (the
    sum for that row), ``w_before`` (the sum over the group's preceding rows) and ``w_total``.
    """
    sum_exprs = {name: f"sum({weight})" for name, weight in weights.items()}
    counts_df = _with_band(aggregate(df, *keys, *order_by, **sum_exprs), order_by[0])
    bands_df = _band_totals(counts_df, keys, {name: name for name in weights})
    return _accumulate(counts_df, bands_df, keys, order_by, list(weights))


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight: str = "1",
    rescan: bool = False,
) -> DataFrame:
    """Return ``value_count`` and the two values around position ``level * (count - 1)`` per group.

    The values are named ``<name>_below`` and ``<name>_above``. Null values are ignored, and
    ``weight`` is each row's frequency weight.

    By default, a single scan shuffles every distinct value. When most values are unique, ``rescan``
    is cheaper: it finds the bands containing the target positions, then rescans for only those.
    """
    positions = {
        f"{name}_{side}": f"{round_fn}({literal(float(level))} * (n_total - 1))"
        for name, level in levels.items()
        for side, round_fn in (("below", "floor"), ("above", "ceil"))
    }

    def in_range_sql(position: str, start: str, size: str) -> str:
        return f"({position} - {start} BETWEEN 0 AND {size} - 1)"

    band_filter = " OR ".join(
        in_range_sql(position, "n_offset", "n_band") for position in positions.values()
    )
    df = df.filter(f"{quote(value_col)} IS NOT NULL")
    if rescan:
        df = _with_band(df, value_col)
        bands_df = materialize(
            _band_totals(df, keys, {"n": weight}).filter(band_filter)
        )
        if fits_broadcast(bands_df):
            df = join_null_safe(
                df, F.broadcast(bands_df), [*keys, "_band"], "left_semi"
            )
    counts_df = _with_band(
        aggregate(df, *keys, value_col, n=f"sum({weight})"), value_col
    )
    if not rescan:
        bands_df = _band_totals(counts_df, keys, {"n": "n"}).filter(band_filter)

    ranked_df = _accumulate(counts_df, bands_df, keys, [value_col], ["n"])
    statistic_exprs = {
        name: f"max(if({in_range_sql(position, 'n_before', 'n')}, {quote(value_col)}, NULL))"
        for name, position in positions.items()
    }
    return aggregate(
        ranked_df, *keys, value_count="coalesce(max(n_total), 0)", **statistic_exprs
    )


def interpolate_quantile_sql(name: str, level: float, transform: str = "none") -> str:
    """Build SQL to interpolate between two ``order_statistics`` after an increasing transform."""
    below, above = (
        to_target(f"{name}_{side}", transform) for side in ("below", "above")
    )
    fraction = f"({literal(float(level))} * (value_count - 1) % 1)"
    return f"{below} + {fraction} * ({above} - {below})"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    weight: str = "1",
    rescan: bool = False,
) -> DataFrame:
    """Return each group's ``value_count`` and a linearly interpolated quantile per named level."""
    return project(
        order_statistics(df, keys, value_col, levels, weight, rescan),
        *keys,
        "value_count",
        **{
            name: interpolate_quantile_sql(name, level)
            for name, level in levels.items()
        },
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate each group's quantiles within ``rank_error`` in one pass, using mergeable sketches.

    ``value_count``, ``min_value`` and ``max_value`` are exact. The sketch uses four times the
    requested accuracy to allow for the error added by merging many partitions.
    """
    column = quote(value_col)
    probabilities = literal([float(level) for level in levels.values()])
    summary_df = aggregate(
        df.filter(f"{column} IS NOT NULL"),
        *keys,
        value_count="count(*)",
        min_value=f"min({column})",
        max_value=f"max({column})",
        quantiles=f"percentile_approx({column}, {probabilities}, {int(4 / rank_error)})",
    )
    quantile_exprs = {name: f"quantiles[{i}]" for i, name in enumerate(levels)}
    return project(
        summary_df, *keys, "value_count", "min_value", "max_value", **quantile_exprs
    )


def top_ranked(
    df: DataFrame, order_by: Mapping[str, bool], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` (True for ascending), ranked from 1."""
    order_clause = ", ".join(
        f"{quote(c)} {'ASC' if asc else 'DESC'}" for c, asc in order_by.items()
    )
    top_df = df.orderBy(*order_by, ascending=list(order_by.values())).limit(limit)
    return project(top_df, "*", **{rank_col: f"row_number() {over([], order_clause)}"})


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``.

    Spark also applies the rank filter before the shuffle, so each task emits one row per key.
    """
    order_clause = ", ".join(f"{quote(column)} DESC" for column in version_cols)
    ranked_df = project(df, "*", _age=f"row_number() {over(keys, order_clause)}")
    return ranked_df.filter("_age = 1").drop("_age")


def _with_band(df: DataFrame, column: str) -> DataFrame:
    value = f"double({quote(column)})"
    band = (
        f"bigint(signum({value})) * floor(log1p(abs({value})) * {_BANDS_PER_LOG_UNIT})"
    )
    return project(df, "*", _band=band)


def _band_totals(
    banded_df: DataFrame, keys: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Sum each weight ``w`` per band as ``w_band``, ``w_offset`` (prior bands) and ``w_total``."""
    running_window = over(keys, "_band", running=True)
    return project(
        aggregate(
            banded_df,
            *keys,
            "_band",
            **{w: f"sum({expr})" for w, expr in weights.items()},
        ),
        *keys,
        "_band",
        **{f"{w}_band": w for w in weights},
        **{f"{w}_offset": f"sum({w}) {running_window} - {w}" for w in weights},
        **{f"{w}_total": f"sum({w}) {over(keys)}" for w in weights},
    )


def _accumulate(
    counts_df: DataFrame,
    bands_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    band_window = over([*keys, "_band"], ", ".join(map(quote, order_by)), running=True)
    return project(
        join_null_safe(counts_df, bands_df, [*keys, "_band"]),
        *keys,
        *order_by,
        *weights,
        *(f"{w}_total" for w in weights),
        **{
            f"{w}_before": f"{w}_offset + sum({w}) {band_window} - {w}" for w in weights
        },
    )
