"""Aggregate and rounding expressions that handle nulls, constant columns and empty groups."""

from __future__ import annotations

# Maps each price scale used in analysis and training to its target transform.
TARGET_SCALES = {"raw": "none", "log": "log1p"}


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation over non-null pairs; null if either input is constant.

    The built-in ``corr`` raises on constant input in ANSI mode. Constant input is detected with
    min and max because rounding can leave a variance merged across partitions slightly nonzero.
    """
    pair_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({expr}) {pair_filter} < max({expr}) {pair_filter}" for expr in (x, y)
    )
    stddev_product = f"sqrt(var_pop({x}) {pair_filter} * var_pop({y}) {pair_filter})"
    return f"if({both_vary}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"


def pair_count(x: str, y: str) -> str:
    """Count the rows where both values are non-null."""
    return f"count_if({x} IS NOT NULL AND {y} IS NOT NULL)"


def sample_stddev(x: str, mean: str, weight: str = "1") -> str:
    """Compute the frequency-weighted sample stddev of non-null values with a known mean."""
    sum_squares = f"if(min({x}) = max({x}), 0, sum({weight} * pow({x} - {mean}, 2)))"
    return f"sqrt(try_divide({sum_squares}, sum({weight}) - 1))"


def sample_skewness(x: str, mean: str, weight: str = "1") -> str:
    """Compute frequency-weighted, bias-corrected skewness of non-null values with a known mean.

    The result is null for fewer than three values, and otherwise 0 if all values are equal.
    """
    n = f"double(sum({weight}))"
    sum_cubes = f"sum({weight} * pow({x} - {mean}, 3))"
    return (
        f"CASE WHEN {n} < 3 THEN NULL WHEN min({x}) = max({x}) THEN 0D ELSE {sum_cubes} * {n} "
        f"/ (({n} - 1) * ({n} - 2) * pow({sample_stddev(x, mean, weight)}, 3)) END"
    )


def error_metrics(predicted: str, actual: str) -> dict[str, str]:
    """Build RMSE, MAE, MAPE and R-squared aggregates over rows where ``actual`` is not null."""
    error = f"(double({predicted}) - {actual})"
    mse = f"avg({error} * {error})"
    return {
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({error}))",
        "mape": f"100 * avg(abs(try_divide({error}, {actual})))",
        "r2": f"if(min({actual}) < max({actual}), "
        f"1 - try_divide({mse}, var_pop({actual})), NULL)",
    }


def coverage_pct(actual: str, bound: str, other_bound: str) -> str:
    """Compute the percentage of values within the bounds (either order), skipping any nulls."""
    in_interval = f"{actual} BETWEEN least({bound}, {other_bound}) AND greatest({bound}, {other_bound})"
    has_bounds = f"{bound} IS NOT NULL AND {other_bound} IS NOT NULL"
    return f"100 * avg(if({has_bounds}, double({in_interval}), NULL))"


def whole(x: str) -> str:
    """Round a double half to even and cast it to bigint; null on overflow."""
    return f"try_cast(rint({x}) AS bigint)"


def rounded_percent(part: str, total: str, decimals: int) -> str:
    """Compute ``100 * part / total`` for integer inputs, rounded half to even.

    Scaling before dividing leaves one correctly rounded operation, which preserves exact ties.
    """
    scale = 10**decimals
    return f"rint({100 * scale}D * {part} / {total}) / {scale}"


def to_price(prediction: str, target_transform: str) -> str:
    """Convert a model prediction to a price by inverting the target transform."""
    return {"log1p": f"expm1({prediction})", "none": prediction}[target_transform]


def to_target(price: str, target_transform: str) -> str:
    """Convert a price to a training target by applying the target transform."""
    return {"log1p": f"log1p({price})", "none": f"double({price})"}[target_transform]
