"""Operators for inspecting schemas, enforcing them and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from ridgepole.functions.sql import array, project, quote


def column_kinds(
    df: DataFrame, ignore: Iterable[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and non-numeric column names, each in schema order."""
    ignored_cols = set(ignore)
    fields = [field for field in df.schema if field.name not in ignored_cols]
    numeric_cols = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return numeric_cols, [
        field.name for field in fields if field.name not in numeric_cols
    ]


def conform_to_schema(
    df: DataFrame, schema: StructType, leading_cols: Iterable[str] = ()
) -> DataFrame:
    """Select ``leading_cols``, then the columns of ``schema`` in order, cast to its types."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in schema.names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Columns are missing: {', '.join(missing_cols)}")
    casts = {
        f.name: f"cast({quote(f.name)} AS {f.dataType.simpleString()})" for f in schema
    }
    return project(df, *leading_cols, **casts)


def melt(df: DataFrame, value_exprs: Iterable[str], *id_cols: str) -> DataFrame:
    """Unpivot to one row per input row and expression, with a 0-based ``position`` and ``value``.

    Grouping by position profiles every column in one scan with one small aggregate, whereas a
    hundred separate aggregate expressions would disable whole-stage code generation.
    """
    return df.selectExpr(
        *map(quote, id_cols), f"posexplode({array(value_exprs)}) AS (position, value)"
    )
