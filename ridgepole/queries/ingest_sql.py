"""DuckDB reference SQL for the ``ingest`` queries."""

from ridgepole.queries.common import HEADLINE_COLUMNS
from ridgepole.queries.common_sql import UPLOAD_CTES, other_values

_HEADLINE = ", ".join(HEADLINE_COLUMNS)
_OTHERS = other_values(HEADLINE_COLUMNS)

READ_LISTING_FILES = (
    f"WITH {UPLOAD_CTES} SELECT file_id, line_no, {_HEADLINE}, {_OTHERS} FROM accepted"
)

QUARANTINED_LISTING_LINES = f"""WITH {UPLOAD_CTES}
SELECT file_id, file_name, line_no, line_text, status AS reason FROM statuses
WHERE status IN ('wrong_width', 'bad_number')"""

INFER_FILE_SCHEMAS = rf"""WITH {UPLOAD_CTES}
SELECT file_id, field_no, csv_header AS header_name, CASE WHEN count(value) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
        ELSE 'text' END AS inferred_type,
    count(value) AS value_count, count(line_no) - count(value) AS null_count
FROM (SELECT file_id, generate_subscripts(names, 1)::INT AS field_no, unnest(names) AS csv_header
      FROM headers) LEFT JOIN fields USING (file_id, csv_header)
GROUP BY file_id, field_no, csv_header"""

CHECK_FILE_HEADERS = f"""WITH {UPLOAD_CTES},
compared AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN names IF NOT list_contains(expected, name)] AS extra
    FROM (SELECT *, (SELECT list(csv_header ORDER BY column_no) FROM column_catalog) AS expected
          FROM headers))
SELECT file_id, file_name, len(names)::INT AS field_count,
    coalesce(array_to_string(missing, '|'), '') AS missing_headers,
    coalesce(array_to_string(extra, '|'), '') AS unknown_headers, names = expected AS same_layout,
    list_contains(names, 'SalePrice') AS has_price,
    list_has_all(['Order', 'PID', 'SalePrice'], missing) AS conforms
FROM compared"""

CSV_HANDOFF_ROUND_TRIP = f"SELECT {_HEADLINE}, {_OTHERS} FROM house_sales"

MERGE_SOLD_LISTINGS = f"""
WITH sold AS (
    SELECT * FROM listings WHERE order_id IS NOT NULL AND sale_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY submitted_at DESC, submission_id DESC) = 1)
SELECT {_HEADLINE},
    if(order_id IN (SELECT order_id FROM house_sales), 'updated', 'inserted') AS merge_action,
    submission_id, {_OTHERS}
FROM sold
UNION ALL
SELECT {_HEADLINE}, 'kept', NULL, {_OTHERS} FROM house_sales ANTI JOIN sold USING (order_id)"""
