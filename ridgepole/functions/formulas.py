"""Row-wise feature formulas that track their source columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from ridgepole.functions.sql import is_in, literal, quote


@dataclass(frozen=True)
class Formula:
    """An expression over ``sources``; ``render`` takes one SQL fragment per source."""

    sources: tuple[str, ...]
    render: Callable[..., str]

    def sql(self, resolve: Callable[[str], str] = quote) -> str:
        """Render the expression, mapping each source column to SQL with ``resolve``."""
        return f"({self.render(*map(resolve, self.sources))})"


def measure(column: str) -> Formula:
    """Cast a column to double."""
    return Formula((column,), lambda value: f"double({value})")


def truncate_to_whole_number(column: str) -> Formula:
    """Cast a numeric or string column to bigint and then to double, dropping any fraction."""
    return Formula((column,), lambda value: f"double(try_cast({value} AS bigint))")


def weighted_sum(weights: Mapping[str, float]) -> Formula:
    """Compute the weighted sum of columns; null if any input is null."""

    def render(*values: str) -> str:
        terms = zip(weights.values(), values)
        return " + ".join(
            f"{literal(float(weight))} * {value}" for weight, value in terms
        )

    return Formula(tuple(weights), render)


def total(*columns: str) -> Formula:
    """Sum the columns; null if any input is null."""
    return weighted_sum(dict.fromkeys(columns, 1.0))


def years_since(start_column: str, end_column: str) -> Formula:
    """Subtract the start year from the end year, which may be a string. Negatives are kept."""
    return Formula(
        (start_column, end_column),
        lambda start, end: f"double(try_cast({end} AS bigint)) - {start}",
    )


def changed_flag(left_column: str, right_column: str) -> Formula:
    """Build a flag that is 1 if the columns differ or either is null, else 0."""
    return Formula((left_column, right_column), lambda a, b: f"if({a} = {b}, 0, 1)")


def membership_flag(column: str, *members: object) -> Formula:
    """Build a flag that is 1 if the value is in ``members``, else 0. Null maps to 0."""
    return Formula((column,), lambda value: f"if({is_in(value, members)}, 1, 0)")


def not_default_flag(column: str, default: object) -> Formula:
    """Build a flag that is 0 if the value equals ``default``, else 1. Null maps to 1."""
    return Formula((column,), lambda value: f"if({value} = {literal(default)}, 0, 1)")


def ordinal_encode(column: str, levels: Sequence[str]) -> Formula:
    """Encode a value as its zero-based index in ``levels``; null for unknown values."""
    return Formula(
        (column,),
        lambda value: f"int(nullif(array_position({literal(levels)}, {value}), 0)) - 1",
    )
