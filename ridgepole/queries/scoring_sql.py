"""DuckDB reference SQL for the ``scoring`` queries."""

from ridgepole.queries.common_sql import (
    CONSTANT_FILLS_SQL,
    ONE_HOT_COLUMNS,
    ERROR_COLUMNS_SQL,
    INDICATOR_NAMES,
    UPLOAD_CTES,
    aligned_ctes,
    scored,
)

_SUBMISSIONS = "SELECT DISTINCT * FROM listings"
_PREDICTIONS_SQL = f"""SELECT submission_id, order_id, pid, predicted_price, price_lower, price_upper,
    interval_width, {ERROR_COLUMNS_SQL} FROM scored"""

SCORE_LISTINGS = (
    f"""WITH RECURSIVE {scored("FROM listings", "'booster'")} {_PREDICTIONS_SQL}"""
)

SCORE_LISTINGS_BY_DISTRIBUTION = f"""
WITH RECURSIVE {scored("FROM listings", "'forest'")} {_PREDICTIONS_SQL}"""

SCORE_LISTING_FILES = f"""WITH RECURSIVE {UPLOAD_CTES}, {scored("FROM accepted", "'compact'")}
SELECT file_id, line_no, order_id, pid, predicted_price, {ERROR_COLUMNS_SQL} FROM scored"""

MODEL_BUNDLE_ROUND_TRIP = f"""
WITH RECURSIVE {scored(_SUBMISSIONS, "'booster', 'forest', 'compact'")}
SELECT bundle, submission_id, interval_kind, predicted_price, price_lower, price_upper
FROM scored JOIN model_bundles USING (bundle)"""

ALIGN_LISTING_FEATURES = f"""WITH {aligned_ctes(_SUBMISSIONS, "'booster'")}
SELECT submission_id, feature_no, feature, feature_value FROM cells JOIN houses USING (row_no)"""

_FEATURE_NAME_CTES = f"""
WITH booster AS (SELECT * FROM model_bundles WHERE bundle = 'booster'),
indicators AS (
    SELECT name FROM (SELECT unnest(features) AS name FROM booster)
    WHERE regexp_matches(name, '^({"|".join(ONE_HOT_COLUMNS)})_')),
yielded AS (
    SELECT *, name NOT IN (SELECT unnest(features || baselines) FROM booster) AS unseen,
        name IN (FROM indicators) AS known
    FROM (SELECT batch_id, submission_id, unnest({INDICATOR_NAMES}) AS name
          FROM (SELECT * REPLACE ({CONSTANT_FILLS_SQL}) FROM listings)))"""

BATCH_ALIGNMENT_REPORT = f"""{_FEATURE_NAME_CTES}
SELECT batch_id, count(DISTINCT submission_id) AS houses,
    (SELECT count(*) FROM indicators) - count(DISTINCT name) FILTER (known) AS absent_count,
    count(DISTINCT name) FILTER (unseen) AS unseen_count,
    coalesce(string_agg(DISTINCT name, '|' ORDER BY name) FILTER (unseen), '') AS unseen_names,
    count(DISTINCT submission_id) FILTER (unseen) AS unseen_houses
FROM yielded GROUP BY batch_id"""

LISTING_ALIGNMENT_FINDINGS = f"""{_FEATURE_NAME_CTES}
SELECT 'dropped' AS finding, name, count(*) AS row_count FROM yielded WHERE unseen GROUP BY name
UNION ALL SELECT 'zero_filled', name, 0 FROM indicators ANTI JOIN yielded USING (name)"""
