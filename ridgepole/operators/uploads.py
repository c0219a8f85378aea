"""Validation and parsing of uploaded CSV files, given as a DataFrame of numbered lines.

Each file's header is resolved once and joined to its lines, so a very large file can be parsed in
parallel across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridgepole.functions import csv_text
from ridgepole.functions.sql import (
    aggregate,
    literal,
    with_columns_evaluated_once,
    project,
)
from ridgepole.housing.columns import (
    HOUSE_COLUMNS,
    IDS,
    LABEL,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    ColumnCatalog,
)
from ridgepole.operators.joins import join_lookup
from ridgepole.runtime import materialize, spread

LINE_STATUSES = ("empty", "wrong_width", "bad_number", "accepted")


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file, with the column ``names`` parsed from its header line."""
    names = csv_text.split_header("line_text")
    return project(
        lines_df.filter("line_no = 1"),
        "file_id",
        "file_name",
        "received_at",
        names=names,
    )


def check_headers(lines_df: DataFrame, catalog: ColumnCatalog) -> DataFrame:
    """Compare each file's header with the catalog. The ID and price columns are optional."""
    expected = literal(catalog.headers.values())
    optional = literal(catalog.headers[column] for column in (*IDS, LABEL))
    return project(
        project(
            file_headers(lines_df), "*", missing=f"array_except({expected}, names)"
        ),
        "file_id",
        "file_name",
        field_count="size(names)",
        missing_headers="array_join(missing, '|')",
        unknown_headers=f"array_join(array_except(names, {expected}), '|')",
        same_layout=f"names = {expected}",
        has_price=f"array_contains(names, {literal(catalog.headers[LABEL])})",
        conforms=f"size(array_except(missing, {optional})) = 0",
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Return the inferred type, non-null count and null count of each column in each file."""
    headers_df = file_headers(lines_df)
    widths_df = materialize(project(headers_df, "file_id", width="size(names)"))
    valid_df = _split_lines(lines_df, widths_df).filter(
        "line_text != '' AND size(fields) = width"
    )
    fields_df = valid_df.selectExpr(
        "file_id", "posexplode(fields) AS (position, field)"
    )
    stats_df = aggregate(
        project(
            fields_df,
            "file_id",
            "position",
            type_no=csv_text.infer_field_type_index("field"),
        ),
        "file_id",
        "position",
        widest="max(type_no)",
        value_count="count_if(type_no > 0)",
        null_count="count_if(type_no = 0)",
    )
    columns_df = headers_df.selectExpr(
        "file_id", "posexplode(names) AS (position, header_name)"
    )
    return project(
        columns_df.join(stats_df, ["file_id", "position"], "left"),
        "file_id",
        field_no="position + 1",
        header_name="header_name",
        inferred_type=f"{literal(csv_text.FIELD_TYPES)}[coalesce(widest, 0)]",
        value_count="coalesce(value_count, 0)",
        null_count="coalesce(null_count, 0)",
    )


def parse_lines(lines_df: DataFrame, catalog: ColumnCatalog) -> DataFrame:
    """Parse data lines into house columns and a ``status``, keeping raw text unless accepted."""

    def field_positions_sql(columns: tuple[str, ...]) -> str:
        headers = literal(catalog.headers[column] for column in columns)
        return f"transform({headers}, header -> int(array_position(names, header)) - 1)"

    def field_values_sql(positions_col: str) -> str:
        field = "get(fields, p)"
        return f"transform({positions_col}, p -> if({csv_text.is_missing(field)}, NULL, {field}))"

    layouts_df = project(
        file_headers(lines_df),
        "file_id",
        width="size(names)",
        numbers_at=field_positions_sql(NUMERIC_COLUMNS),
        texts_at=field_positions_sql(TEXT_COLUMNS),
    )
    split_df = _split_lines(lines_df, materialize(layouts_df))
    fields_df = with_columns_evaluated_once(
        split_df,
        digits=field_values_sql("numbers_at"),
        texts=field_values_sql("texts_at"),
    )
    typed_df = with_columns_evaluated_once(
        fields_df, numbers=f"transform(digits, d -> {csv_text.parse_whole_number('d')})"
    )
    column_exprs = {column: f"numbers[{i}]" for i, column in enumerate(NUMERIC_COLUMNS)}
    column_exprs |= {column: f"texts[{i}]" for i, column in enumerate(TEXT_COLUMNS)}
    status = """CASE WHEN line_text = '' THEN 'empty'
        WHEN width IS NULL THEN 'no_header'
        WHEN size(fields) != width THEN 'wrong_width'
        WHEN size(array_compact(numbers)) < size(array_compact(digits)) THEN 'bad_number'
        ELSE 'accepted' END"""
    return project(
        with_columns_evaluated_once(typed_df, status=status),
        "file_id",
        "line_no",
        "file_name",
        "status",
        line_text="if(status = 'accepted', NULL, line_text)",
        **{column: column_exprs[column] for column in HOUSE_COLUMNS},
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed house records."""
    return project(
        parsed_df.filter("status = 'accepted'"), "file_id", "line_no", *HOUSE_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the rejection reason."""
    rejected_df = parsed_df.filter("status NOT IN ('accepted', 'empty')")
    return project(
        rejected_df, "file_id", "file_name", "line_no", "line_text", reason="status"
    )


def count_line_statuses(lines_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return one row per file, with its data line counts by status."""
    count_exprs = {
        "data_lines": "count(*)",
        **{
            f"{status}_lines": f"count_if(status = '{status}')"
            for status in LINE_STATUSES
        },
        "priced_lines": f"count_if(status = 'accepted' AND {LABEL} > 0)",
    }
    return project(
        file_headers(lines_df).join(
            aggregate(parsed_df, "file_id", **count_exprs), "file_id", "left"
        ),
        "file_id",
        "file_name",
        received_on="date(received_at)",
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
    )


def _split_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    data_lines_df = join_lookup(
        spread(lines_df.filter("line_no > 1")), layouts_df, ["file_id"], "left"
    )
    return with_columns_evaluated_once(
        data_lines_df, fields=csv_text.split_fields("line_text")
    )
