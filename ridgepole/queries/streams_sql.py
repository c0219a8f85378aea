"""DuckDB reference SQL for the final results of ``streams``, computed over the full tables."""

from ridgepole.queries.common_sql import (
    CONSTANT_FILLS_SQL,
    SCORES_UNION_SQL,
    ONE_HOT_COLUMNS,
    UPLOAD_CTES,
    expand_template,
    metrics,
    scored,
)

_SCORED_CTES = (
    f"""WITH RECURSIVE {scored("SELECT DISTINCT * FROM listings", "'booster'")}"""
)

STREAM_SCORE_LISTINGS = f"""{_SCORED_CTES}
SELECT submission_id, order_id, submitted_at::DATE AS submitted_on, predicted_price, price_lower,
    price_upper, interval_width
FROM scored"""

STREAM_UPSERT_VALUATIONS = f"""{_SCORED_CTES}
SELECT order_id, submission_id, pid, neighborhood, predicted_price, price_lower, price_upper
FROM scored WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY submitted_at DESC, submission_id DESC) = 1
"""

_STATUSES = ("empty", "wrong_width", "bad_number", "accepted")

STREAM_INGEST_LISTING_FILES = f"""WITH {UPLOAD_CTES}
SELECT file_id, headers.file_name, received_at::DATE AS received_on, count(status) AS data_lines,
    {expand_template("count(*) FILTER (status = '#') AS #_lines", _STATUSES)},
    count(*) FILTER (status = 'accepted' AND sale_price > 0) AS priced_lines
FROM headers LEFT JOIN statuses USING (file_id) GROUP BY 1, 2, 3"""

STREAM_DAILY_ACCURACY = f"""
SELECT model_name, scored_at::DATE AS scored_on, count(*) AS row_count, count(price) AS priced_rows,
    {metrics("estimate", "price")},
    100 * avg(((price - bound_low) * (price - bound_high) <= 0)::INT) AS coverage_pct
FROM (SELECT DISTINCT *, if(actual_price > 0, actual_price, NULL) AS price FROM ({SCORES_UNION_SQL}))
GROUP BY 1, 2"""

STREAM_MODEL_GAPS = """
SELECT order_id, a.estimate AS estimate_a, b.estimate AS estimate_b, a.estimate - b.estimate AS gap,
    (epoch_us(b.scored_at) - epoch_us(a.scored_at)) / 1e6 AS lag_seconds
FROM (SELECT DISTINCT * FROM scores_a) a JOIN (SELECT DISTINCT * FROM scores_b) b USING (order_id)
WHERE abs(lag_seconds) <= 24 * 60 * 60"""

STREAM_UNSEEN_LEVELS = f"""
SELECT submitted_at::DATE AS submitted_on, house_column, level_text,
    count(DISTINCT submission_id) AS submissions, min(submission_id) AS first_submission_id
FROM (SELECT submission_id, submitted_at, unnest({ONE_HOT_COLUMNS}) AS house_column,
          unnest([{expand_template("#", ONE_HOT_COLUMNS)}]) AS level_text
      FROM (SELECT * REPLACE ({CONSTANT_FILLS_SQL}) FROM listings))
WHERE house_column || '_' || level_text NOT IN (
    SELECT unnest(features || baselines) FROM model_bundles WHERE bundle = 'booster')
GROUP BY 1, 2, 3"""
