"""Helpers for safely composing Spark SQL strings.

The tables here are about a hundred columns wide and most projections are generated from rules.
Every ``Column`` method is a call into the JVM, which adds seconds to building such a plan, so
expressions are built as strings and parsed once.
"""

from __future__ import annotations

import math
import numbers
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# "$" is escaped because Spark substitutes "${...}" variables before parsing SQL.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python scalar, sequence or mapping to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return "'" + value.translate(_ESCAPES) + "'"
    if isinstance(value, numbers.Integral):
        return str(int(value))
    if isinstance(value, numbers.Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Mapping):
        return (
            f"map({', '.join(f'{literal(k)}, {literal(v)}' for k, v in value.items())})"
        )
    if isinstance(value, Iterable):
        return array(map(literal, value))
    raise TypeError(f"No SQL literal for {value!r}")


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(**fields: str) -> str:
    """Build a named struct from the given expressions."""
    return f"named_struct({', '.join(f'{literal(k)}, {v}' for k, v in fields.items())})"


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate (null for null input), or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def stack(names: Iterable[str], rows: Iterable[Iterable[str]]) -> str:
    """Build a generator that explodes each input row into one row per list of expressions."""
    names = list(names)
    structs = (struct(**dict(zip(names, row, strict=True))) for row in rows)
    return f"inline({array(structs)})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` ("*" for all), followed by the aliased ``expressions``."""
    return rows.selectExpr(
        *(name if name == "*" else quote(name) for name in columns),
        *(f"{expr} AS {quote(name)}" for name, expr in expressions.items()),
    )


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Replace or append columns, preserving order. Expressions read the original values."""
    return project(rows, **{name: quote(name) for name in rows.columns} | expressions)


def with_columns_evaluated_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append expensive columns so that each is evaluated once per row.

    The optimizer inlines a plain projection into every downstream filter on it. Wrapping the
    expressions in a generator prevents this.
    """
    return rows.selectExpr("*", stack(expressions, [expressions.values()]))


def aggregate(rows: DataFrame, /, *keys: str, **aggregations: str) -> DataFrame:
    """Compute ``aggregations`` grouped by ``keys``, or globally if no keys are given."""
    return rows.groupBy(*map(quote, keys)).agg(*aliased_columns(**aggregations))


def over(
    partition_keys: Iterable[str], order_by: str = "", running: bool = False
) -> str:
    """Build a window clause; ``running`` sets a frame from the first row to the current row."""
    partition_by = ", ".join(map(quote, partition_keys))
    clauses = [
        f"PARTITION BY {partition_by}" if partition_by else "",
        f"ORDER BY {order_by}" if order_by else "",
        "ROWS UNBOUNDED PRECEDING" if running else "",
    ]
    return f"OVER ({' '.join(filter(None, clauses))})"


def concat_with_nulls(values: Iterable[str]) -> str:
    """Concatenate values with '|' for compact reports, rendering nulls as '<null>'."""
    string_array = array(f"string({value})" for value in values)
    return f"array_join({string_array}, '|', '<null>')"
