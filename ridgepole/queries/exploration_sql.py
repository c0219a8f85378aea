"""DuckDB reference SQL for the ``exploration`` queries."""

from ridgepole.housing.columns import HOUSE_COLUMNS, NUMERIC_COLUMNS
from ridgepole.queries.common_sql import (
    PROTECTED_COLUMNS,
    corr,
    expand_template,
    half_even_ratio,
)

_SALES = f"""
WITH cells AS (
    SELECT *, house_column IN {NUMERIC_COLUMNS} AS is_numeric,
        if(is_numeric, text, NULL)::DOUBLE AS number
    FROM (SELECT order_id, sale_price, unnest({list(HOUSE_COLUMNS)}) AS house_column,
              unnest(range(1, {len(HOUSE_COLUMNS) + 1}))::INT AS column_no,
              unnest([{expand_template("#::VARCHAR", HOUSE_COLUMNS)}]) AS text
          FROM house_sales)),
scales AS (
    SELECT unnest(['raw', 'log']) AS target_scale, unnest([sale_price, ln(1 + sale_price)]) AS v
    FROM house_sales WHERE sale_price > 0),
derived AS (
    SELECT sale_price AS y,
        unnest(['total_sf', 'house_age', 'gr_liv_area', 'year_built']) AS feature,
        unnest([coalesce(total_bsmt_sf, 0) + first_flr_sf + second_flr_sf, yr_sold - year_built,
                gr_liv_area, year_built]) AS x
    FROM house_sales),
quartiles AS (
    SELECT order_id, overall_qual, sale_price,
        quantile_cont(sale_price::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY overall_qual) AS q
    FROM house_sales WHERE overall_qual IS NOT NULL AND sale_price IS NOT NULL),
boxed AS (
    SELECT *,
        least(q[1], min(sale_price) FILTER (sale_price >= 2.5 * q[1] - 1.5 * q[3]) OVER quality)
            AS whisker_low,
        greatest(q[3], max(sale_price) FILTER (sale_price <= 2.5 * q[3] - 1.5 * q[1]) OVER quality)
            AS whisker_high
    FROM quartiles WINDOW quality AS (PARTITION BY overall_qual))"""

EXPLORE_HOUSE_SALES = f"""{_SALES}
SELECT house_column, column_no, if(is_numeric, 'numeric', 'text') AS column_kind,
    count(*) AS row_count, count(*) - count(text) AS null_count, min(number) AS min_value,
    max(number) AS max_value, avg(number) AS mean_value,
    {corr("if(house_column = 'sale_price', NULL, number)", "sale_price")} AS price_corr
FROM cells GROUP BY ALL"""

PREVIEW_HOUSE_SALES = "SELECT * FROM house_sales ORDER BY order_id LIMIT 5"

DESCRIBE_PRICE = f"""{_SALES}
SELECT target_scale, count(*) AS sale_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
    quantile_cont(v, 0.75) AS q3, max(v) AS max_value,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v - centre) END
        AS skewness
FROM (SELECT *, avg(v) OVER (PARTITION BY target_scale) AS centre FROM scales) GROUP BY ALL"""

PRICE_HISTOGRAMS = f"""{_SALES},
ranges AS (
    SELECT target_scale, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low,
        max(v) + margin AS high, unnest(range(40))::INT AS bin_no
    FROM scales GROUP BY target_scale)
SELECT target_scale, bin_no, low + bin_no * (high - low) / 40 AS bin_low,
    low + (bin_no + 1) * (high - low) / 40 AS bin_high,
    count(*) FILTER (least(floor(40 * (v - low) / (high - low)), 39) = bin_no) AS sale_count
FROM ranges JOIN scales USING (target_scale) GROUP BY ALL"""

NULL_PROFILE = f"""
SELECT house_column, row_number() OVER (ORDER BY null_count DESC, column_no)::INT AS null_rank,
    null_count, {half_even_ratio("1000 * null_count", "row_count")} / 10 AS null_pct,
    count(*) OVER ()::INT AS columns_with_nulls
FROM ({EXPLORE_HOUSE_SALES}) WHERE null_count > 0 QUALIFY null_rank <= 12"""

PRICE_CORRELATIONS = f"""{_SALES}
SELECT house_column, row_number() OVER (ORDER BY price_corr DESC, column_no)::INT AS corr_rank,
    price_corr, pair_rows
FROM (SELECT house_column, column_no, {corr("number", "sale_price")} AS price_corr,
          count(number + sale_price) AS pair_rows
      FROM cells WHERE house_column != 'sale_price' GROUP BY ALL)
WHERE price_corr IS NOT NULL QUALIFY corr_rank <= 12"""

CORRELATION_MATRIX = f"""{_SALES},
main AS (
    SELECT * FROM cells WHERE house_column IN (
        'sale_price', 'overall_qual', 'gr_liv_area', 'first_flr_sf', 'total_bsmt_sf', 'garage_cars',
        'garage_area', 'totrms_abvgrd', 'year_built', 'full_bath'))
SELECT a.house_column AS column_a, b.house_column AS column_b,
    count(a.number + b.number) AS pair_rows, {corr("a.number", "b.number")} AS correlation
FROM main a JOIN main b USING (order_id) GROUP BY ALL"""

ENGINEERED_CORRELATIONS = f"""{_SALES}
SELECT feature, feature IN ('total_sf', 'house_age') AS engineered, count(x + y) AS pair_rows,
    {corr("x", "y")} AS price_corr
FROM derived GROUP BY ALL"""

PRICE_BOX_BY_QUALITY = f"""{_SALES}
SELECT overall_qual, count(*) AS sale_count, q[1] AS q1, q[2] AS median_price, q[3] AS q3,
    whisker_low, whisker_high, count(*) FILTER (sale_price < whisker_low) AS outliers_low,
    count(*) FILTER (sale_price > whisker_high) AS outliers_high
FROM boxed GROUP BY ALL"""

PRICE_OUTLIER_SALES = f"""{_SALES}
SELECT order_id, overall_qual, sale_price FROM boxed
WHERE sale_price < whisker_low OR sale_price > whisker_high"""

NEIGHBORHOOD_PRICE_RANKING = """
SELECT neighborhood, row_number() OVER (ORDER BY median_price, neighborhood)::INT AS price_rank,
    sale_count, median_price, price_rank = 1 AS is_cheapest,
    price_rank = count(*) OVER () AS is_priciest,
    median_price / nullif(min(median_price) OVER (), 0) AS ratio_to_cheapest
FROM (SELECT neighborhood, count(*) AS sale_count, median(sale_price::DOUBLE) AS median_price
      FROM house_sales WHERE neighborhood IS NOT NULL AND sale_price IS NOT NULL GROUP BY ALL)"""

_BIN = (
    "if(#_min = #_max, 0, least(40 * (# - #_min) // (#_max - #_min), 39))::INT AS #_bin"
)

FEATURE_PRICE_DENSITY = f"""{_SALES}
SELECT feature, {expand_template(_BIN, "xy")}, count(*) AS sale_count, x_min, x_max, y_min, y_max
FROM (SELECT *, {expand_template("min(#) OVER w AS #_min, max(#) OVER w AS #_max", "xy")} FROM derived
      WHERE x + y IS NOT NULL AND feature != 'year_built' WINDOW w AS (PARTITION BY feature))
GROUP BY ALL"""

SCREEN_LOW_VARIANCE_COLUMNS = f"""{_SALES}
SELECT house_column, first(text ORDER BY n DESC, text NULLS FIRST) AS top_value,
    max(n) AS top_count, max(n) / sum(n) AS top_share, count(text) AS distinct_values,
    20 * max(n) >= 19 * sum(n) AS low_variance
FROM (SELECT house_column, text, count(*) AS n FROM cells GROUP BY ALL)
WHERE house_column NOT IN {tuple(PROTECTED_COLUMNS)} GROUP BY ALL"""

FIND_REDUNDANT_COLUMNS = f"""{_SALES},
described AS (SELECT * FROM cells WHERE text IS NOT NULL AND house_column NOT IN {tuple(PROTECTED_COLUMNS)})
SELECT a.house_column AS column_a, b.house_column AS column_b,
    if(is_numeric, 'correlation', 'equal_share') AS measure, count(*) AS pair_rows,
    if(is_numeric, {corr("a.number", "b.number")}, avg((a.text = b.text)::INT)) AS strength
FROM described a JOIN described b USING (order_id, is_numeric) WHERE a.column_no < b.column_no
GROUP BY 1, 2, is_numeric HAVING abs(strength) >= 0.8"""

LEVEL_PRICE_IMPACT = f"""{_SALES}
SELECT house_column, text AS level_text, count(*) AS sale_count,
    count(*) / (SELECT count(*) FROM house_sales WHERE sale_price > 0) AS sale_share,
    median(sale_price::DOUBLE) AS median_price,
    median_price / (SELECT median(v) FROM scales WHERE target_scale = 'raw') AS price_ratio
FROM cells WHERE sale_price > 0 AND NOT is_numeric GROUP BY house_column, text"""
