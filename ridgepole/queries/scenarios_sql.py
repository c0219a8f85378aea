"""DuckDB reference SQL for the ``scenarios`` queries."""

from ridgepole.housing.columns import HOUSE_COLUMNS, HOUSE_TYPES
from ridgepole.queries.common_sql import (
    PROTECTED_COLUMNS,
    round_dollars,
    expand_template,
    other_values,
    scored,
)

_RULE_PRICE_SQL = """list_transform([floor(
    (30000 + 70 * gr_liv_area + 25 * total_bsmt_sf + 18000 * (overall_qual - 5) + 4000 * fireplaces
        + 6000 * garage_cars - 250 * (2010 - year_built) + 30 * pool_area
        - if(central_air = 'N', 8000, 0) - if(functional = 'Typ', 0, 25000))
    * if(neighborhood IN ('Opalcrest', 'Starnleigh', 'HighVorn'), 1.25, 1.00)
    * if(condition_1 IN ('Artery', 'Feedr', 'RRAn', 'RRNn'), 0.92, 1.00)
)::BIGINT], lambda p: if(p < 40000, 40000, p))[1]"""

_TIER_EXPRS = {
    "overall_qual": round_dollars("3 + 6 * t"),
    "gr_liv_area": round_dollars("900 + 2600 * t"),
    **dict.fromkeys(("total_bsmt_sf", "bsmt_unf_sf"), round_dollars("500 + 1500 * t")),
    **dict.fromkeys(
        ("year_built", "year_remod_add", "garage_yr_blt"),
        round_dollars("1940 + 68 * t"),
    ),
    **dict.fromkeys(("garage_cars", "full_bath"), round_dollars("1 + 2 * t")),
    "garage_area": "250 + 130 * garage_cars",
    "fireplaces": round_dollars("2 * t"),
    "fireplace_qu": "if(fireplaces > 0, 'Gd', NULL)",
    "totrms_abvgrd": "5 + floor(5 * t)::BIGINT",
    "bedroom_abvgr": "2 + floor(2 * t)::BIGINT",
    "house_style": "if(t > 0.5, '2Story', '1Story')",
    "first_flr_sf": "floor(if(t > 0.5, 0.55, 1.00) * gr_liv_area)::BIGINT",
    "second_flr_sf": "gr_liv_area - first_flr_sf",
    "neighborhood": "['Sootwick', 'Quillmere', 'Larkhollow', 'Wrenmoor', 'Opalcrest']"
    "[1 + least(floor(5 * t), 4)::INT]",
    "kitchen_qual": "if(overall_qual >= 8, 'Ex', if(overall_qual >= 6, 'Gd', 'TA'))",
    **dict.fromkeys(("exter_qual", "bsmt_qual"), "if(overall_qual >= 7, 'Gd', 'TA')"),
}

_SWEEP_SQL = f"""
    SELECT * FROM (SELECT * EXCLUDE ({expand_template("#", _TIER_EXPRS)}), unnest(range(30))::INT AS step_no
                   FROM probe_bases)
    JOIN (SELECT step_no, {", ".join(f"{expr} AS {name}" for name, expr in _TIER_EXPRS.items())}
          FROM (SELECT range::INT AS step_no, range / 29 AS t FROM range(30))) USING (step_no)"""

_OVERRIDES_SQL = ", ".join(
    f"if(list_contains(changed, '{c}'), "
    f"nullif(texts[list_position(changed, '{c}')], 'NA')::{sql_type}, {c}) AS {c}"
    for c, sql_type in HOUSE_TYPES.items()
)


def _variants_sql(source_sql: str, kinds_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (changed, texts) REPLACE ({_OVERRIDES_SQL})
    FROM (SELECT *, unnest([{kinds_sql}]) AS kind FROM ({source_sql})) JOIN (
        SELECT kind, scenario, scenario_no, twin, list(house_column ORDER BY arm DESC, override_id)
            AS changed, list(new_value ORDER BY arm DESC, override_id) AS texts
        FROM (SELECT *, unnest(range(arm, if(kind = 'pair', 2, 1))) AS twin FROM scenario_overrides)
        GROUP BY ALL) USING (kind)"""


_SUBMISSIONS = "SELECT DISTINCT * FROM listings"
_MODELS = "'booster', 'forest'"
_SWEEP_COLUMNS = [column for column in HOUSE_COLUMNS if column in _TIER_EXPRS]
_PRICING_COLUMNS = {
    *_TIER_EXPRS,
    "pid",
    "condition_1",
    "central_air",
    "functional",
    "pool_area",
}
_PROBE_COLUMNS = [column for column in HOUSE_COLUMNS if column in _PRICING_COLUMNS]

RULE_PRICE = f"SELECT order_id, {_RULE_PRICE_SQL} AS rule_price FROM house_sales"

TIER_SWEEP = f"""
SELECT order_id AS base_id, step_no, {expand_template("#", _SWEEP_COLUMNS)}, {other_values(_SWEEP_COLUMNS + PROTECTED_COLUMNS)}
FROM ({_SWEEP_SQL})"""

BUILD_PROBE_SETS = f"""
SELECT order_id AS base_id, 4000 + i AS probe_no, coalesce(kind, 'spread') AS segment, scenario,
    900000000 + i AS pid, {expand_template("#", _PROBE_COLUMNS[1:])}, {_RULE_PRICE_SQL} AS sale_price,
    {other_values(_PROBE_COLUMNS + PROTECTED_COLUMNS)}
FROM (SELECT *, CASE kind WHEN 'outlier' THEN 30 + scenario_no
          WHEN 'pair' THEN 38 + 2 * scenario_no + twin ELSE step_no END AS i
      FROM (({_SWEEP_SQL}) UNION ALL BY NAME ({_variants_sql("FROM probe_bases", "'outlier', 'pair'")})))"""

TIER_SWEEP_RESPONSE = f"""WITH RECURSIVE {scored(_SWEEP_SQL, _MODELS)}
SELECT bundle, step_no, count(*) AS houses, avg(predicted_price) AS mean_price,
    min(predicted_price) AS min_price, max(predicted_price) AS max_price,
    avg(interval_width) AS mean_width, count({_RULE_PRICE_SQL}) AS rule_houses,
    avg(predicted_price - {_RULE_PRICE_SQL}) AS mean_rule_gap
FROM scored GROUP BY 1, 2"""

STRESS_TEST_MODELS = f"""WITH RECURSIVE {scored(_variants_sql(_SUBMISSIONS, "'outlier'"), _MODELS)}
SELECT submission_id, scenario, b.predicted_price AS booster_price,
    f.predicted_price AS forest_price, b.predicted_price - f.predicted_price AS gap,
    b.interval_width AS booster_width, f.interval_width AS forest_width
FROM scored b JOIN scored f USING (submission_id, scenario) WHERE b.bundle < f.bundle"""

FEATURE_WORTH = f"""WITH RECURSIVE {scored(_variants_sql(_SUBMISSIONS, "'pair'"), _MODELS)}
SELECT bundle, scenario, count(*) AS houses, avg(effect) AS mean_effect,
    median(effect::DOUBLE) AS median_effect, count(*) FILTER (effect > 0) AS houses_up,
    count(*) FILTER (effect < 0) AS houses_down
FROM (SELECT bundle, scenario, changed.predicted_price - baseline.predicted_price AS effect
      FROM scored baseline JOIN scored changed USING (submission_id, scenario, bundle)
      WHERE baseline.twin < changed.twin)
GROUP BY 1, 2"""
