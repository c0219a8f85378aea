"""DuckDB reference SQL for the ``comparison`` queries."""

from ridgepole.queries.common_sql import (
    SCORES_UNION_SQL,
    ERROR_COLUMNS_SQL,
    corr,
    round_dollars,
    metrics,
)

_R2 = "1 - avg((estimate - actual_price) ** 2) / nullif(var_pop(actual_price), 0) AS r2"

_SCORES = f"""
WITH scores AS (
    SELECT *, abs(bound_high - bound_low) AS width,
        if(width IS NULL, NULL, least(bound_low, bound_high)) AS low,
        if(width IS NULL, NULL, greatest(bound_low, bound_high)) AS high
    FROM ({SCORES_UNION_SQL})),
published AS (
    SELECT model_name, bound_low > bound_high AS crossed, order_id, pid,
        {round_dollars("estimate")} AS predicted_price, {round_dollars("low")} AS price_lower,
        {round_dollars("high")} AS price_upper, {round_dollars("width")} AS interval_width, {ERROR_COLUMNS_SQL}
    FROM scores),
pairs AS (
    SELECT order_id, a.actual_price, a.estimate AS estimate_a, b.estimate AS estimate_b,
        a.estimate - b.estimate AS gap, a.width AS width_a, b.width AS width_b
    FROM scores a JOIN scores b USING (order_id) WHERE a.model_name < b.model_name)"""

COMPARE_MODEL_ACCURACY = f"""{_SCORES},
measured AS (
    SELECT model_name, n, unnest(['mae', 'mape', 'r2']) AS metric, unnest([mae, mape, r2]) AS value
    FROM (SELECT model_name, count(*) AS n, {metrics("estimate", "actual_price")}, {_R2}
          FROM scores WHERE actual_price > 0 GROUP BY model_name))
SELECT metric, a.n AS rows_a, b.n AS rows_b, a.value AS value_a, b.value AS value_b,
    ['b', 'a'][1 + ((a.value > b.value) = (metric = 'r2'))::INT] AS winner
FROM measured a JOIN measured b USING (metric) WHERE a.model_name < b.model_name"""

PREDICTION_REPORT = f"""{_SCORES}
SELECT * EXCLUDE (model_name, crossed) FROM published WHERE model_name = 'a'"""

PREDICTION_SELF_CHECK = f"""{_SCORES}
SELECT model_name, count(*) AS row_count, count(error_pct) AS priced_rows,
    avg(abs(price_error)) FILTER (actual_price > 0) AS mae, avg(error_pct) AS mape,
    count(error_pct + interval_width) AS interval_rows,
    100 * avg((actual_price BETWEEN price_lower AND price_upper)::INT) FILTER (actual_price > 0)
        AS coverage_pct,
    count(*) FILTER (crossed) AS crossed_rows
FROM published GROUP BY model_name"""

ACCURACY_BY_NEIGHBORHOOD = f"""{_SCORES}
SELECT model_name, neighborhood, count(*) AS row_count, {metrics("estimate", "actual_price")}, {_R2}
FROM scores LEFT JOIN house_sales USING (order_id) WHERE actual_price > 0 GROUP BY 1, 2"""

ERROR_BY_PRICE_DECILE = f"""{_SCORES}
SELECT model_name, decile, count(*) AS row_count, min(actual_price) AS min_price,
    max(actual_price) AS max_price, avg(error) AS mean_error, avg(abs(error)) AS mae,
    100 * avg(abs(error) / actual_price) AS mape, avg(width) AS mean_width,
    100 * avg((actual_price BETWEEN low AND high)::INT) AS coverage_pct
FROM (SELECT *, estimate - actual_price AS error,
          (1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY actual_price) - 1)
              // count(*) OVER (PARTITION BY model_name))::INT AS decile
      FROM scores WHERE actual_price > 0)
GROUP BY 1, 2"""

MODEL_AGREEMENT = f"""{_SCORES}
SELECT count(*) AS pair_count,
    (SELECT count(*) FROM scores_a ANTI JOIN scores_b USING (order_id)) AS only_a,
    (SELECT count(*) FROM scores_b ANTI JOIN scores_a USING (order_id)) AS only_b,
    {corr("estimate_a", "estimate_b")} AS price_corr, avg(abs(gap)) AS mean_abs_gap,
    count(width_a + width_b) AS width_pairs, {corr("width_a", "width_b")} AS width_corr
FROM pairs"""

DISAGREEMENT_HISTOGRAM = f"""{_SCORES},
bins AS (
    SELECT bin_no, low + bin_no * (high - low) / 60 AS bin_low,
        low + (bin_no + 1) * (high - low) / 60 AS bin_high
    FROM (SELECT if(min(gap) = max(gap), 0.5, 0) AS margin, min(gap) - margin AS low,
              max(gap) + margin AS high, unnest(range(60))::INT AS bin_no
          FROM pairs HAVING count(*) > 0))
SELECT *, (SELECT count(*) FROM pairs WHERE gap >= bin_low AND (gap < bin_high OR bin_no = 59))
    AS pair_count
FROM bins"""

LARGEST_DISAGREEMENTS = f"""{_SCORES}
SELECT order_id, row_number() OVER (ORDER BY abs(gap) DESC, order_id)::INT AS gap_rank,
    estimate_a, estimate_b, gap, neighborhood, overall_qual, gr_liv_area, sale_price
FROM (SELECT * FROM pairs QUALIFY row_number() OVER (
          PARTITION BY order_id ORDER BY abs(gap) DESC, estimate_a DESC, estimate_b DESC) = 1)
    LEFT JOIN house_sales USING (order_id)
QUALIFY gap_rank <= 100"""

PREDICTED_VS_ACTUAL_DENSITY = f"""{_SCORES}
SELECT chart, floor(x / 10000)::BIGINT AS x_bin, floor(y / 10000)::BIGINT AS y_bin,
    count(*) AS pair_count, 1.05 * max(max(greatest(x, y))) OVER (PARTITION BY chart) AS axis_max
FROM (SELECT unnest(['a_vs_actual', 'b_vs_actual', 'b_vs_a']) AS chart,
          unnest([actual_price, actual_price, estimate_a]) AS x,
          unnest([estimate_a, estimate_b, estimate_b]) AS y
      FROM pairs)
WHERE x IS NOT NULL GROUP BY 1, 2, 3"""

_PROBES = """
WITH matched AS (
    SELECT set_id, probe_no, row_number() OVER (probes ORDER BY probe_no)::INT AS position_no,
        count(*) OVER probes - position_no AS later,
        if(later < 12, 'pair', if(later < 20, 'outlier', 'spread')) AS segment,
        a.estimate AS estimate_a, b.estimate AS estimate_b,
        a.bound_width AS width_a, b.bound_width AS width_b
    FROM probe_scores a JOIN probe_scores b USING (set_id, probe_no)
    WHERE a.model_name = 'a' AND b.model_name = 'b' WINDOW probes AS (PARTITION BY set_id)),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY set_id, segment ORDER BY probe_no)::INT AS place
    FROM matched)"""

COMPARE_MODEL_BEHAVIOUR = f"""{_PROBES}
SELECT set_id, count(*) AS probes, {corr("estimate_a", "estimate_b")} AS price_corr,
    avg(abs(estimate_a - estimate_b)) AS mean_abs_gap, count(width_a + width_b) AS width_pairs,
    {corr("width_a", "width_b")} AS width_corr
FROM matched GROUP BY set_id"""

LABEL_PROBE_SEGMENTS = f"""{_PROBES}
SELECT set_id, probe_no, position_no, segment, estimate_a, estimate_b FROM matched"""

PROBE_OUTLIER_GAPS = f"""{_PROBES}
SELECT set_id, probe_no, place AS outlier_no, estimate_a, estimate_b, estimate_a - estimate_b AS gap
FROM placed WHERE segment = 'outlier'"""

PROBE_PAIR_EFFECTS = f"""{_PROBES}
SELECT set_id, (place - 1) // 2 AS pair_no,
    ['+ Fireplace', '- Central Air', '+ Finished Basement', '+ Extra Bathroom',
     'Nicer Neighbourhood', '+1 Overall Quality'][pair_no + 1] AS pair_name,
    arg_max(estimate_a, place) - arg_min(estimate_a, place) AS effect_a,
    arg_max(estimate_b, place) - arg_min(estimate_b, place) AS effect_b,
    sign(effect_a) = sign(effect_b) AS same_direction
FROM placed WHERE segment = 'pair' GROUP BY 1, 2 HAVING count(*) = 2"""

PROBE_MEAN_EFFECTS = f"""
SELECT pair_no, pair_name, count(*) AS probe_sets, avg(effect_a) AS mean_effect_a,
    avg(effect_b) AS mean_effect_b, 100 * avg(same_direction::INT) AS same_direction_pct
FROM ({PROBE_PAIR_EFFECTS}) GROUP BY ALL"""

PROBE_AGREEMENT_DENSITY = f"""{_PROBES}
SELECT chart, segment, floor(x / 10000)::BIGINT AS x_bin, floor(y / 10000)::BIGINT AS y_bin,
    count(*) AS probes
FROM (SELECT segment, unnest(['price', 'width']) AS chart, unnest([estimate_a, width_a]) AS x,
          unnest([estimate_b, width_b]) AS y
      FROM matched)
WHERE x + y IS NOT NULL GROUP BY ALL"""
