"""DuckDB fragments that several plain-SQL statements share.

They spell the business rules out a second time on purpose: the tests compare each query with its
statement, which only proves something if the two have no logic in common.
"""

from __future__ import annotations

from collections.abc import Iterable

from ridgepole.housing.columns import HOUSE_COLUMNS, NUMERIC_COLUMNS

DROPPED_COLUMNS = """street alley utilities condition_2 roof_matl low_qual_fin_sf three_ssn_porch pool_area
    pool_qc misc_feature misc_val""".split()
NONE_FILLED_COLUMNS = (
    """mas_vnr_type bsmt_qual bsmt_cond bsmt_exposure bsmtfin_type_1 bsmtfin_type_2
    fireplace_qu garage_type garage_finish garage_qual garage_cond fence""".split()
)
ZERO_FILLED_COLUMNS = (
    """mas_vnr_area bsmtfin_sf_1 bsmtfin_sf_2 bsmt_unf_sf total_bsmt_sf bsmt_full_bath
    bsmt_half_bath garage_yr_blt garage_area garage_cars""".split()
)
ORDINAL_COLUMNS = """exter_qual bsmt_qual bsmt_exposure bsmtfin_type_1 heating_qc kitchen_qual garage_finish
    paved_drive""".split()
ONE_HOT_COLUMNS = (
    """ms_zoning neighborhood bldg_type house_style foundation exterior_1st garage_type
    sale_condition lot_config""".split()
)
PROTECTED_COLUMNS = ["order_id", "pid", "sale_price"]
MEDIAN_FILLED_COLUMNS = [
    c
    for c in NUMERIC_COLUMNS
    if c not in DROPPED_COLUMNS + ZERO_FILLED_COLUMNS + PROTECTED_COLUMNS
]


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """The template once per name, which replaces every '#'."""
    return separator.join(template.replace("#", name) for name in names)


def union(template: str, names: Iterable[str]) -> str:
    """``each`` for whole statements."""
    return expand_template(template, names, " UNION ALL ")


def other_values(left_out: Iterable[str]) -> str:
    """The remaining house columns as one text."""
    others = [column for column in HOUSE_COLUMNS if column not in set(left_out)]
    texts = expand_template("coalesce(#::VARCHAR, '<null>')", others)
    return f"concat_ws('|', {texts}) AS other_values"


def corr(x: str, y: str) -> str:
    """Pearson correlation, null instead of NaN."""
    return f"nullif(corr({x}, {y}), 'NaN'::DOUBLE)"


def round_dollars(x: str) -> str:
    """Whole dollars, half to even."""
    return f"round_even({x}, 0)::BIGINT"


def half_even_ratio(numerator: str, denominator: str) -> str:
    """A ratio of positive integers, rounded half to even without floating point."""
    n = f"({numerator})::HUGEINT"
    d = f"({denominator})::HUGEINT"
    return f"({n} // {d} + (2 * ({n} % {d}) + {n} // {d} % 2 > {d})::INT)::DOUBLE"


def metrics(predicted: str, actual: str) -> str:
    """RMSE, MAE and MAPE."""
    error = f"({predicted} - {actual})"
    return f"""sqrt(avg({error} ** 2)) AS rmse, avg(abs({error})) AS mae,
        100 * avg(abs({error}) / {actual}) AS mape"""


ERROR_COLUMNS_SQL = f"""actual_price, try(predicted_price - actual_price) AS price_error,
    {half_even_ratio("10000::HUGEINT * abs(price_error)", "nullif(greatest(actual_price, 0), 0)")}
        / 100 AS error_pct"""

CONSTANT_FILLS_SQL = expand_template(
    "coalesce(#, 'None') AS #", NONE_FILLED_COLUMNS
) + expand_template(", coalesce(#, 0)::DOUBLE AS #", ZERO_FILLED_COLUMNS, "")

_ORDINAL_RANK_TEMPLATE = (
    "list_position((SELECT grades FROM column_catalog WHERE house_column = '#'), #) - 1"
)
_BASE_FEATURES = """lot_area overall_qual mas_vnr_area exter_qual bsmt_qual bsmt_exposure bsmtfin_type_1
    total_bsmt_sf heating_qc central_air gr_liv_area bedroom_abvgr kitchen_abvgr kitchen_qual
    totrms_abvgrd fireplaces garage_finish garage_area paved_drive yr_sold""".split()
NUMERIC_FEATURES = {
    name: _ORDINAL_RANK_TEMPLATE.replace("#", name) if name in ORDINAL_COLUMNS else name
    for name in _BASE_FEATURES
} | {
    "central_air": "if(central_air = 'Y', 1, 0)",
    "yr_sold": "trunc(yr_sold::DOUBLE)",
    "total_sf": "total_bsmt_sf + first_flr_sf + second_flr_sf",
    "bsmt_fin_sf": "bsmtfin_sf_1 + bsmtfin_sf_2",
    "total_baths": "full_bath + bsmt_full_bath + (half_bath + bsmt_half_bath) / 2",
    "total_porch_sf": "wood_deck_sf + open_porch_sf + enclosed_porch + screen_porch",
    "house_age": "trunc(yr_sold::DOUBLE) - year_built",
    "remod_age": "trunc(yr_sold::DOUBLE) - year_remod_add",
    "remodelled": "if(year_remod_add = year_built, 0, 1)",
    "near_negative": "if(condition_1 IN ('Artery', 'Feedr', 'RRNn', 'RRAn', 'RRNe', 'RRAe'), 1, 0)",
    "near_positive": "if(condition_1 IN ('PosN', 'PosA'), 1, 0)",
    "has_deductions": "if(functional = 'Typ', 0, 1)",
}

INDICATOR_NAMES = "[" + expand_template("'#_' || #", ONE_HOT_COLUMNS) + "]"


def aligned_ctes(houses: str, bundles: str) -> str:
    """Tables ``houses`` (with ``row_no``) and ``aligned``, each bundle's list of feature values."""
    fill = "coalesce(#, [f.fill_value FOR f IN fills IF f.house_column = '#'][1]) AS #"
    cases = " ".join(f"WHEN '{name}' THEN made_{name}" for name in NUMERIC_FEATURES)
    made = ", ".join(
        f"({value})::DOUBLE AS made_{name}" for name, value in NUMERIC_FEATURES.items()
    )
    return f"""
    houses AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({houses})),
    filled AS (
        SELECT * REPLACE ({CONSTANT_FILLS_SQL}, {expand_template(fill, MEDIAN_FILLED_COLUMNS)})
        FROM (SELECT *, unnest([{bundles}]) AS bundle FROM houses)
            JOIN model_bundles USING (bundle)),
    aligned AS MATERIALIZED (
        SELECT row_number() OVER () AS case_no, row_no, bundle,
            [CASE f {cases} ELSE if(list_contains(names, f), 1, 0) END FOR f IN features] AS inputs
        FROM (SELECT row_no, bundle, features, {made}, {INDICATOR_NAMES} AS names FROM filled)),
    cells AS MATERIALIZED (
        SELECT row_no, bundle, generate_subscripts(inputs, 1)::INT AS feature_no,
            unnest(features) AS feature, unnest(inputs) AS feature_value
        FROM aligned JOIN model_bundles USING (bundle))"""


def scored(houses: str, bundles: str) -> str:
    """``aligned``, and a table ``scored`` of the houses with each bundle's prices."""
    price = "exp(sum(exact_value) FILTER (submodel = '#')::DOUBLE) - 1 AS #_price"
    child = """(SELECT node_id FROM model_trees c WHERE c.bundle = n.bundle
        AND c.submodel = n.submodel AND c.tree_no = n.tree_no AND c.node_no = n.#_no) AS #_id"""
    return f"""{aligned_ctes(houses, bundles)},
    linked AS MATERIALIZED (
        SELECT n.*, list_position(features, feature) AS feature_no,
            {expand_template(child, ["left", "right"])}, leaf_value::DECIMAL(38, 20) AS exact_value
        FROM model_trees n JOIN model_bundles USING (bundle)),
    walk AS (
        SELECT case_no, node_id FROM aligned JOIN linked USING (bundle) WHERE node_no = 0
        UNION ALL
        SELECT case_no, if(coalesce(inputs[feature_no] < threshold, nulls_left), left_id, right_id)
        FROM walk JOIN linked USING (node_id) JOIN aligned USING (case_no) WHERE left_no != -1),
    outputs AS (
        SELECT * FROM aligned JOIN (
            SELECT case_no, {expand_template(price, ["point", "lower", "upper"])},
                list_sort(flatten(list(leaf_prices) FILTER (submodel = 'distribution'))) AS pool
            FROM walk JOIN linked USING (node_id) WHERE left_no = -1 GROUP BY case_no
        ) USING (case_no)),
    unrounded AS (
        SELECT row_no, bundle, coalesce(point_price, pool[(len(pool) + 1) // 2]) AS price,
            coalesce(least(lower_price, upper_price), pool[(len(pool) + 19) // 20]) AS low,
            coalesce(greatest(lower_price, upper_price), pool[(19 * len(pool) + 19) // 20]) AS high
        FROM outputs),
    scored AS MATERIALIZED (
        SELECT houses.*, bundle, price, sale_price AS actual_price,
            {round_dollars("price")} AS predicted_price, {round_dollars("low")} AS price_lower,
            {round_dollars("high")} AS price_upper, {round_dollars("high - low")} AS interval_width
        FROM unrounded JOIN houses USING (row_no))"""


_PIVOT_COLUMNS_SQL = ", ".join(
    f"max({'number' if c in NUMERIC_COLUMNS else 'value'}) FILTER (house_column = '{c}') AS {c}"
    for c in HOUSE_COLUMNS
)

# Uploads taken apart into ``headers``, ``fields``, a status per line and the ``accepted`` houses.
UPLOAD_CTES = rf"""
    split AS MATERIALIZED (
        SELECT *, [if(f[2] = '"', replace(f[3:-2], '""', '"'), f[2:]) FOR f IN regexp_extract_all(
            ',' || if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text),
            ',("(?:[^"]|"")*"|[^,]*)')] AS texts
        FROM listing_files),
    headers AS (
        SELECT file_id, file_name, received_at, texts AS names FROM split WHERE line_no = 1),
    fields AS (
        SELECT * EXCLUDE (text), if(text IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ), NULL, text) AS value
        FROM (SELECT file_id, line_no, unnest(names) AS csv_header, unnest(texts) AS text
              FROM split JOIN headers USING (file_id)
              WHERE line_no > 1 AND line_text != '' AND len(texts) = len(names))),
    typed AS MATERIALIZED (
        SELECT file_id, line_no, {_PIVOT_COLUMNS_SQL}, coalesce(bool_or(
            house_column IN {NUMERIC_COLUMNS} AND value IS NOT NULL AND number IS NULL
        ), false) AS has_bad_number
        FROM (SELECT *, try_cast(regexp_extract(value, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT) AS number
              FROM fields LEFT JOIN column_catalog USING (csv_header))
        GROUP BY file_id, line_no),
    accepted AS (SELECT * FROM typed WHERE NOT has_bad_number),
    statuses AS (
        SELECT file_id, file_name, line_no, line_text, sale_price, CASE
            WHEN line_text = '' THEN 'empty' WHEN has_bad_number IS NULL THEN 'wrong_width'
            WHEN has_bad_number THEN 'bad_number' ELSE 'accepted' END AS status
        FROM listing_files LEFT JOIN typed USING (file_id, line_no) WHERE line_no > 1)"""

SCORES_UNION_SQL = union("SELECT '#' AS model_name, * FROM scores_#", "ab")
