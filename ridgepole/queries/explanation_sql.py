"""DuckDB reference SQL for the ``explanation`` queries.

Shapley values are computed directly from the definition, by summing over all coalitions of the
features on each leaf's path.
"""

from ridgepole.queries.common_sql import aligned_ctes, corr, scored

_SHAPLEY_CTES = """
nodes AS (SELECT * FROM model_trees WHERE bundle = 'booster' AND submodel = 'point'),
ancestry AS (
    SELECT node_id AS leaf, tree_no, node_no, cover FROM nodes WHERE left_no = -1
    UNION ALL
    SELECT leaf, tree_no, n.node_no, n.cover FROM ancestry a JOIN nodes n USING (tree_no)
    WHERE a.node_no IN (n.left_no, n.right_no)),
steps AS MATERIALIZED (
    SELECT leaf, feature, threshold, nulls_left, a.node_no = left_no AS went_left,
        a.cover / n.cover AS share,
        1 << (dense_rank() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS flag
    FROM ancestry a JOIN nodes n USING (tree_no) WHERE a.node_no IN (n.left_no, n.right_no)),
players AS MATERIALIZED (
    SELECT leaf, feature, flag, product(share) AS share, count(*) OVER (PARTITION BY leaf) AS size
    FROM steps GROUP BY leaf, feature, flag),
subsets AS (SELECT DISTINCT leaf, unnest(range(1 << size)) AS flags FROM players),
worth AS MATERIALIZED (
    SELECT leaf, met.flags AS met, known.flags AS known,
        product(if(known.flags & flag > 0, (met.flags & flag > 0)::DOUBLE, share)) AS reach
    FROM players JOIN subsets met USING (leaf) JOIN subsets known USING (leaf) GROUP BY ALL),
gains AS MATERIALIZED (
    SELECT p.leaf, p.feature, lacking.met, sum(leaf_value * (adding.reach - lacking.reach)
        * factorial(bit_count(lacking.known)) * factorial((size - bit_count(adding.known))::INT)
        / factorial(size::INT)) AS gain
    FROM players p JOIN nodes ON node_id = p.leaf JOIN worth lacking ON lacking.leaf = p.leaf
        JOIN worth adding ON (adding.leaf, adding.met, adding.known)
            = (p.leaf, lacking.met, lacking.known + flag)
    WHERE lacking.known & flag = 0 GROUP BY ALL),
patterns AS (
    SELECT row_no, leaf, bit_or(flag) - bit_or(
        if(coalesce(feature_value < threshold, nulls_left) = went_left, 0, flag)) AS met
    FROM cells JOIN steps USING (feature) GROUP BY ALL),
base AS (
    SELECT sum(leaf_value * cover / (
        SELECT cover FROM nodes root WHERE root.tree_no = nodes.tree_no AND node_no = 0))
    FROM nodes),
parts AS MATERIALIZED (
    SELECT row_no, feature_no, feature, feature_value, total IS NOT NULL AS used,
        coalesce(total, 0) AS attribution
    FROM cells LEFT JOIN (
        SELECT row_no, feature, sum(gain) AS total FROM patterns JOIN gains USING (leaf, met)
        GROUP BY ALL) USING (row_no, feature)),
ranking AS (
    SELECT feature, feature_no, row_number() OVER (
            ORDER BY avg(abs(attribution)) DESC, feature_no)::INT AS importance_rank,
        avg(abs(attribution)) AS mean_abs_attribution, count(*) AS houses
    FROM parts GROUP BY feature, feature_no),
bars AS (
    SELECT row_no, bar_no, if(bar_no = 12, 'other features', min(feature)) AS feature,
        if(bar_no = 12, NULL, min(feature_value)) AS feature_value, sum(attribution) AS attribution,
        (FROM base) + sum(sum(attribution)) OVER (PARTITION BY row_no ORDER BY bar_no)
            AS running_value
    FROM (SELECT *, least(12, row_number() OVER (
              PARTITION BY row_no ORDER BY abs(attribution) DESC, feature_no))::INT AS bar_no
          FROM parts)
    GROUP BY row_no, bar_no)"""

_SALES_CTES = f"""WITH RECURSIVE {scored("FROM house_sales", "'booster'")}, {_SHAPLEY_CTES},
middle AS (
    SELECT price FROM scored
    QUALIFY abs(2 * row_number() OVER (ORDER BY price) - count(*) OVER () - 1) <= 1),
exemplars AS (
    (SELECT 'typical' AS exemplar, * FROM scored WHERE price IN (FROM middle)
     ORDER BY order_id LIMIT 1)
    UNION ALL (SELECT 'most_expensive', * FROM scored WHERE sale_price IS NOT NULL
               ORDER BY sale_price DESC, order_id LIMIT 1)
    UNION ALL (SELECT 'biggest_underprediction', * FROM scored WHERE sale_price IS NOT NULL
               ORDER BY price - sale_price, order_id LIMIT 1))"""

EXPLAIN_MODEL = f"{_SALES_CTES} SELECT * EXCLUDE (feature_no) FROM ranking"

TREE_ATTRIBUTIONS = f"""{_SALES_CTES}
SELECT order_id, feature, feature_value, attribution, (FROM base) AS base_value
FROM parts JOIN houses USING (row_no) WHERE used"""

ATTRIBUTION_SAMPLE = f"""{_SALES_CTES}
SELECT order_id, feature, importance_rank, feature_value, attribution
FROM (SELECT * FROM houses ORDER BY md5('sample:42:' || order_id), order_id LIMIT 500)
    JOIN parts USING (row_no) JOIN ranking USING (feature)
WHERE importance_rank <= 15"""

EXEMPLAR_HOUSES = f"""{_SALES_CTES}
SELECT exemplar, order_id, price AS predicted_price, actual_price FROM exemplars"""

EXEMPLAR_WATERFALLS = f"""{_SALES_CTES}
SELECT exemplar, order_id, bars.* EXCLUDE (row_no) FROM exemplars JOIN bars USING (row_no)"""

LISTING_WATERFALLS = f"""
WITH RECURSIVE {aligned_ctes("SELECT DISTINCT * FROM listings", "'booster'")}, {_SHAPLEY_CTES}
SELECT submission_id, bars.* EXCLUDE (row_no) FROM houses JOIN bars USING (row_no)"""

ATTRIBUTION_DEPENDENCE = f"""{_SALES_CTES}
SELECT feature, feature_value, importance_rank = 1 AS is_top, count(*) AS houses,
    avg(attribution) AS mean_attribution, min(attribution) AS min_attribution,
    max(attribution) AS max_attribution
FROM parts JOIN ranking USING (feature)
WHERE importance_rank = 1 OR feature IN ('overall_qual', 'house_age') GROUP BY 1, 2, 3"""

IMPORTANCE_VS_CORRELATION = f"""{_SALES_CTES}
SELECT feature, mean_abs_attribution, importance_rank, price_corr,
    row_number() OVER (ORDER BY round(abs(price_corr), 9) DESC NULLS LAST, feature_no)::INT
        AS corr_rank,
    corr_rank - importance_rank AS rank_shift
FROM ranking JOIN (
    SELECT feature, {corr("feature_value", "sale_price")} AS price_corr
    FROM cells JOIN houses USING (row_no) GROUP BY feature) USING (feature)"""
