"""SQL expressions for parsing CSV lines.

Spark's CSV reader applies one header to a whole directory and supports a single null token.
Uploaded files each have their own header and use many null tokens, so they are read as raw lines.
"""

from __future__ import annotations

from ridgepole.functions.sql import is_in, literal

# The null tokens that pandas recognises by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Field types from narrowest to widest; a column takes the widest type among its fields.
FIELD_TYPES = ("empty", "integer", "decimal", "text")

_BYTE_ORDER_MARK = literal("\ufeff")
# Possessive quantifiers keep the regex engine from recursing on very long quoted fields.
_FIELD_AND_COMMA = literal(r'("(?:[^"]++|"")*+"|[^,]*+),')
_WHOLE_NUMBER = literal(r"\A-?[0-9]+(\.0)?\z")
_INTEGER = literal(r"\A-?[0-9]+\z")
_DECIMAL = literal(r"\A-?[0-9]+\.[0-9]+\z")


def split_fields(line: str) -> str:
    """Split a CSV line into unquoted fields, using a plain split if it contains no quotes."""
    unquoted = (
        """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    fields = f"regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA}, 1)"
    parsed = f"transform({fields}, f -> {unquoted})"
    return f"""if(contains({line}, '"'), {parsed}, split({line}, ','))"""


def split_header(line: str) -> str:
    """Split a header line into column names, stripping any byte order mark."""
    return split_fields(
        f"if(startswith({line}, {_BYTE_ORDER_MARK}), substr({line}, 2), {line})"
    )


def is_missing(field: str) -> str:
    """Check whether a field is one of the ``NULL_TOKENS``."""
    return is_in(field, NULL_TOKENS)


def parse_whole_number(field: str) -> str:
    """Parse digits with an optional minus sign and optional '.0' as a bigint; otherwise null."""
    digits = f"substring_index({field}, '.', 1)"
    return f"if({field} RLIKE {_WHOLE_NUMBER}, try_cast({digits} AS bigint), NULL)"


def infer_field_type_index(field: str) -> str:
    """Infer the narrowest type for a field, as an index into ``FIELD_TYPES``."""
    return (
        f"CASE WHEN {is_missing(field)} THEN 0 WHEN {field} RLIKE {_INTEGER} THEN 1 "
        f"WHEN {field} RLIKE {_DECIMAL} THEN 2 ELSE 3 END"
    )
