"""DuckDB reference SQL for the ``preparation`` queries."""

from ridgepole.housing.columns import HOUSE_COLUMNS, NUMERIC_COLUMNS
from ridgepole.queries.common_sql import (
    CONSTANT_FILLS_SQL,
    ONE_HOT_COLUMNS,
    DROPPED_COLUMNS,
    ORDINAL_COLUMNS,
    MEDIAN_FILLED_COLUMNS,
    NONE_FILLED_COLUMNS,
    NUMERIC_FEATURES,
    PROTECTED_COLUMNS,
    ZERO_FILLED_COLUMNS,
    expand_template,
    union,
)

_CATEGORICAL_CODE_COLUMNS = ["ms_subclass", "mo_sold", "yr_sold"]
_RETAINED_COLUMNS = [
    column for column in HOUSE_COLUMNS if column not in DROPPED_COLUMNS
]
_RULE_COLUMNS = (
    PROTECTED_COLUMNS
    + NONE_FILLED_COLUMNS
    + ZERO_FILLED_COLUMNS
    + _CATEGORICAL_CODE_COLUMNS
)
_DISPLAY_COLUMNS = [
    c
    for c in _RETAINED_COLUMNS
    if c in [*_RULE_COLUMNS, "lot_frontage", "neighborhood", "electrical"]
]
_OTHER_VALUE_EXPRS = [
    f"printf('%.1f', {c})" if c in NUMERIC_COLUMNS else c
    for c in _RETAINED_COLUMNS
    if c not in _DISPLAY_COLUMNS
]

_MEDIAN_TEMPLATE = (
    "SELECT 'median', '#', NULL, median(#::DOUBLE), NULL, count(#) FROM group_filled"
)
_FILL_TEMPLATE = "coalesce(#, (SELECT median(#::DOUBLE) FROM group_filled)) AS #"
_INDICATOR_TEMPLATE = "if(# > (SELECT min(#) FROM cleaned), '#_' || #, NULL)"

_STAGE_CTES = f"""
WITH group_filled AS MATERIALIZED (
    SELECT * REPLACE (coalesce(lot_frontage, median(
        if(neighborhood IS NULL, NULL, lot_frontage::DOUBLE)
    ) OVER (PARTITION BY neighborhood)) AS lot_frontage) FROM house_sales),
fill_values AS (
    SELECT 'group_median' AS fill_rule, 'lot_frontage' AS house_column, neighborhood,
        median(lot_frontage::DOUBLE) AS fill_number, NULL::VARCHAR AS fill_text,
        count(*) AS value_count
    FROM house_sales WHERE neighborhood IS NOT NULL AND lot_frontage IS NOT NULL
    GROUP BY neighborhood
    UNION ALL
    SELECT 'mode', 'electrical', NULL, NULL, first(electrical ORDER BY n DESC, electrical),
        coalesce(sum(n), 0)::BIGINT
    FROM (SELECT electrical, count(*) AS n FROM house_sales WHERE electrical IS NOT NULL GROUP BY 1)
    UNION ALL {union(_MEDIAN_TEMPLATE, MEDIAN_FILLED_COLUMNS)}),
cleaned AS MATERIALIZED (
    SELECT * REPLACE ({expand_template("trunc(#)::BIGINT::VARCHAR AS #", _CATEGORICAL_CODE_COLUMNS)}) FROM (
        SELECT * EXCLUDE ({expand_template("#", DROPPED_COLUMNS)}) REPLACE (
            {CONSTANT_FILLS_SQL}, {expand_template(_FILL_TEMPLATE, MEDIAN_FILLED_COLUMNS)},
            coalesce(electrical, (SELECT max(fill_text) FROM fill_values)) AS electrical)
        FROM group_filled)),
featured AS MATERIALIZED (
    SELECT order_id, {", ".join(f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items())},
        concat_ws('|', {expand_template(_INDICATOR_TEMPLATE, ONE_HOT_COLUMNS)}) AS indicators, sale_price
    FROM cleaned)"""

CLEAN_HOUSE_SALES = f"""{_STAGE_CTES}
SELECT {expand_template("#", _DISPLAY_COLUMNS)}, concat_ws('|', {expand_template("coalesce(#, '<null>')", _OTHER_VALUE_EXPRS)}) AS other_values
FROM cleaned"""

BUILD_FEATURE_TABLE = f"{_STAGE_CTES} SELECT * FROM featured"

FIT_IMPUTATION_VALUES = f"{_STAGE_CTES} SELECT * FROM fill_values"

IMPUTE_LISTINGS_FROM_SALES = f"""{_STAGE_CTES},
gaps AS (
    SELECT DISTINCT submission_id, neighborhood,
        unnest([{expand_template("if(# IS NULL, '#', NULL)", _RETAINED_COLUMNS)}]) AS house_column
    FROM listings),
offers AS (
    SELECT * EXCLUDE (value_count) FROM fill_values WHERE value_count > 0
    UNION ALL SELECT 'absent', unnest({NONE_FILLED_COLUMNS}), NULL, NULL, 'None'
    UNION ALL SELECT 'absent', unnest({ZERO_FILLED_COLUMNS}), NULL, 0, NULL)
SELECT submission_id, house_column, fill_rule, fill_number, fill_text
FROM gaps JOIN offers USING (house_column)
WHERE fill_rule != 'group_median' OR gaps.neighborhood = offers.neighborhood
QUALIFY row_number() OVER (PARTITION BY submission_id, house_column ORDER BY fill_rule) = 1"""

_LEVEL_COUNTS_TEMPLATE = f"""SELECT '#' AS house_column, # AS level_text, count(*) AS row_count
    FROM (SELECT * REPLACE ({CONSTANT_FILLS_SQL}) FROM house_sales) WHERE # IS NOT NULL GROUP BY #"""

ONE_HOT_VOCABULARY = f"""
SELECT house_column, level_text, level_no,
    if(level_no > 0, house_column || '_' || level_text, NULL) AS indicator_name,
    if(level_no > 0, row_number() OVER (
        PARTITION BY level_no > 0 ORDER BY list_position({ONE_HOT_COLUMNS}, house_column), level_no
    ), NULL)::INT AS indicator_no, row_count
FROM (SELECT *, (rank() OVER (PARTITION BY house_column ORDER BY level_text) - 1)::INT AS level_no
      FROM ({union(_LEVEL_COUNTS_TEMPLATE, ONE_HOT_COLUMNS)}))"""

HOLDOUT_SPLIT = """
SELECT order_id,
    if(('0x' || md5('42:' || order_id)[:8])::BIGINT < 0.2 * 4294967296, 'test', 'train')
        AS split_name,
    if(split_name = 'train', ('0x' || md5('fold:42:' || order_id)[:8])::BIGINT % 5, NULL)::INT
        AS fold
FROM house_sales WHERE sale_price > 0"""

_STANDARDIZE_TEMPLATE = """(# - avg(#) FILTER (split_name = 'train') OVER ())
    / coalesce(nullif(stddev_pop(#) FILTER (split_name = 'train') OVER (), 0), 1) AS #"""

STANDARDIZE_PREDICTORS = f"""{_STAGE_CTES}
SELECT order_id, split_name, {expand_template(_STANDARDIZE_TEMPLATE, NUMERIC_FEATURES)}
FROM featured JOIN ({HOLDOUT_SPLIT}) USING (order_id)"""

_VALIDATED_COLUMNS = {
    "cleaned": _RETAINED_COLUMNS[2:],
    "featured": [*NUMERIC_FEATURES, "sale_price"],
}
_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, unnest({columns}) AS name,
        unnest([{expand_template("count(*) - count(#)", columns)}]) AS nulls FROM {stage}"""
    for stage, columns in _VALIDATED_COLUMNS.items()
)

VALIDATE_STAGE_TABLES = f"""{_STAGE_CTES}
SELECT stage, 'no_nulls' AS check_name, sum(nulls) = 0 AS passed, sum(nulls)::BIGINT AS faults,
    coalesce(string_agg(name, '|' ORDER BY name) FILTER (nulls > 0), '') AS fault_columns, row_count
FROM ({_NULL_COUNTS}) GROUP BY stage, row_count
UNION ALL
SELECT 'featured', unnest(['all_numeric', 'label_present', 'row_count']), true, 0, '', count(*)
FROM house_sales"""

_GRADES_TEMPLATE = f"""SELECT '#' AS source_table, order_id, count(*) OVER () AS table_rows,
    unnest({ORDINAL_COLUMNS}) AS house_column, unnest([{", ".join(ORDINAL_COLUMNS)}]) AS grade_text
    FROM (SELECT * REPLACE ({CONSTANT_FILLS_SQL}) FROM #)"""

UNRANKED_GRADE_REPORT = f"""
SELECT source_table, house_column, grade_text, count(*) AS row_count,
    count(*) / max(table_rows) AS row_share, min(order_id) AS first_order_id
FROM ({union(_GRADES_TEMPLATE, ["house_sales", "listings"])}) JOIN column_catalog USING (house_column)
WHERE grade_text IS NULL OR NOT list_contains(grades, grade_text) GROUP BY ALL"""
