"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

from __future__ import annotations

from ridgepole.llm import quality

_WORD = r"[^\x20\x09-\x0D]+"
_BLANK = r"[\x20\x09-\x0D]"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXTS = "texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)"


def _windows_sql(width: int, text_expr: str = "text") -> str:
    """Build the ``words`` and ``windows`` CTEs, both keyed by document and position."""
    return f"""
words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{_WORD}') AS found FROM texts)
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
)"""


EXACT_COPY_GROUPS = f"""
WITH {_TEXTS}
SELECT doc_id, first(doc_id) OVER best AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(text, '{_BLANK}', '', 'g') AS content FROM texts)
WINDOW best AS (PARTITION BY content ORDER BY length(text) DESC, doc_id)
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE {_TEXTS}, {_windows_sql(3, _LOWER)},
shingles AS (SELECT DISTINCT doc_id, content FROM windows WHERE width = 3 OR place = 1),
sizes AS (
    SELECT doc_id, count(content) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (content) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size, doc_id = component_id AS kept
FROM sizes JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH {_TEXTS}, {_windows_sql(50)},
repeats AS (FROM windows WHERE width = 50 QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, 1 AS gone FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM texts LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH {_TEXTS}, {_windows_sql(3)},
repeats AS (FROM windows WHERE width = 3 QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY 1
),
lines AS (
    SELECT *, len(regexp_extract_all(line, '{_WORD}')) AS words,
        length(regexp_replace(line, '{_BLANK}', '', 'g')) AS chars,
        len(regexp_extract_all(line, '[#*$%&|<>]')) AS symbols,
        len(regexp_extract_all(line, '[#*$%&|<>!]')) AS marks,
        len(regexp_extract_all(line, $re${quality.MENU_SEPARATOR}$re$)) AS separators,
        row_number() OVER (PARTITION BY doc_id, line) > 1 AS is_repeat
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
),
judged AS (
    SELECT *, CASE
        WHEN words = 0 THEN NULL
        WHEN separators > 1 AND words <= 5 * separators
            OR words <= 30 AND regexp_matches(line, $re${quality.MENU_ITEM}$re$) THEN 'navigation'
        WHEN is_repeat OR words <= 30 AND regexp_matches(line, $re${quality.BOILERPLATE_NOTICE}$re$)
            THEN 'boilerplate'
        WHEN marks >= 4 AND 100 * marks > 15 * chars
            OR NOT regexp_matches(line, $re${quality.SENTENCE_END}$re$) THEN 'punctuation'
        END AS failure
    FROM lines
)
SELECT doc_id, sum(words)::BIGINT AS n_words, sum(chars)::BIGINT AS word_chars,
    sum(symbols)::BIGINT AS n_symbols, count(*) FILTER (is_repeat AND words > 0) AS n_dup_lines,
    coalesce(max(n), 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * sum(if(failure IS NULL, 0, chars)) <= 40 * word_chars AS kept,
    sum(if(failure IS NULL, 0, chars))::BIGINT AS lost_chars,
    count(*) FILTER (failure = 'navigation') AS n_navigation_lines,
    count(*) FILTER (failure = 'boilerplate') AS n_boilerplate_lines,
    count(*) FILTER (failure = 'punctuation') AS n_punctuation_lines
FROM judged LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
